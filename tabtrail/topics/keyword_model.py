"""An offline, keyword-based stub of the labelling model, for testing jobs without LLM costs."""

import json

from tabtrail.functions.labels import OTHER
from tabtrail.topics.language_model import TextModel
from tabtrail.topics.prompts import PAGES_HEADING, TAXONOMY_HEADING

_MAX_LABELS = 3


def label_by_keyword(prompt: str) -> str:
    """Answer a labelling prompt. A topic matches if the title contains its name's first word."""
    instructions, _, payload = prompt.rpartition(f"\n{TAXONOMY_HEADING}\n")
    taxonomy, pages = map(json.loads, payload.split(f"\n{PAGES_HEADING}\n"))
    topic_names = sorted({topic["name"] for topic in taxonomy})
    keywords = {name: name.partition(" ")[0].lower() for name in topic_names}

    def match_topics(title: str | None) -> list[str]:
        if not title:
            return []
        title_lower = title.lower()
        return [name for name in topic_names if keywords[name] in title_lower][
            :_MAX_LABELS
        ] or [OTHER]

    def explain_match(name: str) -> str:
        return (
            f'The title mentions "{keywords[name]}".'
            if name in keywords
            else "No topic fits."
        )

    if '"reasoning"' in instructions:
        matched_topics = match_topics(pages[0]["title"])
        return json.dumps(
            {name: {"reasoning": explain_match(name)} for name in matched_topics}
        )
    return json.dumps(
        {page["url"]: {"classes": match_topics(page["title"])} for page in pages}
    )


KEYWORD_MODEL = TextModel(label_by_keyword, name="keywords", wave_size=None, attempts=1)
