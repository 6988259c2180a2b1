"""Reference parser that processes model replies one at a time with a brute-force tokenizer."""

import json
import re

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]+|//[^\r\n]*|/\*.*?\*/|("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[-+.\w]+|.)""",
    re.S,
)


def parse_reply(reply: str | None) -> tuple[str, dict | None]:
    """Return a reply's parse status and JSON object, which is None unless the status is ``ok``."""
    if reply is None:
        return "no_reply", None
    start, end = reply.find("{"), reply.rfind("}")
    if not 0 <= start < end:
        return "no_object", None
    tokens = ["", *filter(None, _TOKEN_PATTERN.findall(reply[start : end + 1])), ""]
    normalized_tokens = []
    for prev_token, token, next_token in zip(tokens, tokens[1:], tokens[2:]):
        if token == "," and next_token in ("]", "}") and prev_token not in ("[", "{"):
            continue
        if next_token == ":" and re.fullmatch(r"\w+", token):
            token = f'"{token}"'
        elif len(token) > 1 and token[0] == "'":
            replacements = {"\\'": "'", '"': '\\"'}
            token = '"%s"' % re.sub(
                r'\\.|"',
                lambda match: replacements.get(match[0], match[0]),
                token[1:-1],
            )
        normalized_tokens.append(token)
    try:
        return "ok", json.loads(" ".join(normalized_tokens), parse_constant=int)
    except ValueError:
        return "invalid", None


def get_string_member(value: object, name: str) -> str | None:
    """Return the named member of a JSON object if it is a string, otherwise None."""
    member = value.get(name) if isinstance(value, dict) else None
    return member if isinstance(member, str) else None


def filter_strings(value: object) -> list[str]:
    """Return the strings in ``value``, or an empty list if it is not a list."""
    return (
        [item for item in value if isinstance(item, str)]
        if isinstance(value, list)
        else []
    )


def extract_topics(reply: str | None) -> dict[str, tuple]:
    """Map each topic in a reply to its description, example domains and example titles."""
    return {
        name: (
            get_string_member(value, "description"),
            filter_strings(value.get("example_domains")),
            filter_strings(value.get("example_titles")),
        )
        for name, value in (parse_reply(reply)[1] or {}).items()
        if isinstance(value, dict)
    }


def distinct_calls(calls: list[dict], *stages: str) -> list[dict]:
    """Return calls deduplicated by ID, oldest first, filtered to ``stages`` if given."""
    calls_by_id = {
        call["call_id"]: call for call in calls if not stages or call["stage"] in stages
    }
    return [calls_by_id[call_id] for call_id in sorted(calls_by_id)]


def extract_labels(calls: list[dict], settings: list[dict]) -> list[tuple]:
    """Return one row per page sent for labelling, skipping pages with a null URL.

    Each row is ``(call_id, entry_no, domain, title, url, source, topics)``.
    """
    patterns_by_domain = {
        site["domain"]: (site["scrolling_urls"] or "").split(",") for site in settings
    }
    rows = []
    for call in distinct_calls(calls, "assign"):
        status, assignments = parse_reply(call["reply"])
        scrolling_patterns = [
            pattern.strip()
            for pattern in patterns_by_domain.get(call["domain"], [])
            if pattern.strip()
        ]
        for entry_no, page in enumerate(call["entries"] or [], 1):
            if not page or page["url"] is None:
                continue
            assignment = (assignments or {}).get(page["url"])
            topics = []
            if isinstance(assignment, dict):
                classes = assignment.get("classes")
                topics = ["None"] if classes in (None, []) else filter_strings(classes)
            if "Scrolling" not in topics and any(
                pattern in page["url"] for pattern in scrolling_patterns
            ):
                topics.append("Scrolling")
            source = "llm" if status == "ok" else "llm_failed"
            rows.append(
                (
                    call["call_id"],
                    entry_no,
                    call["domain"],
                    page["title"],
                    page["url"],
                    source,
                    topics,
                )
            )
    return rows
