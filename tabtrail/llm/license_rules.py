"""License detection rules and the parser for their file format."""

import re
from dataclasses import dataclass
from importlib import resources

# Priority of each rule kind. Resolves overlapping matches and doubles as a confidence percentage.
PRIORITIES = {
    "tag": 100,
    "denial": 95,
    "text": 90,
    "link": 85,
    "notice": 80,
    "name": 60,
    "family": 40,
    "phrase": 30,
}

_INNERMOST_GROUP_PATTERN = re.compile(r"\([^()]*\)")


@dataclass(frozen=True)
class LicenseRule:
    """A regular expression over lowercase words that identifies a license.

    In ``pattern``, a space matches any word separator and ``\\w+`` matches any single word, so
    "Version 2.0" is ``version 2 0``. Except in a ``phrase``, ``licens`` also matches ``licenc``.
    A ``denial`` suppresses the matches it overlaps but produces no label itself.

    The rule is evaluated only on texts that contain all its ``keywords``. Each keyword must be a
    required word of the pattern, so that this prefilter never drops a match.
    """

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str

    def __post_init__(self):
        re.compile(self.pattern)
        if self.kind not in PRIORITIES:
            raise ValueError(f"unknown kind of rule: {self.kind}")
        if not self.keywords or not set(self.keywords) <= _extract_required_words(
            self.pattern
        ):
            raise ValueError(
                f"{self.keywords} aren't all required words of {self.pattern!r}"
            )

    @property
    def priority(self) -> int:
        """The priority of the rule's kind."""
        return PRIORITIES[self.kind]

    @property
    def expression(self) -> str:
        """The pattern, expanded to match both spellings of "license" unless it is a ``phrase``."""
        if self.kind == "phrase":
            return self.pattern
        return self.pattern.replace("licens", "licen[cs]")


def parse_rules(rules_text: str) -> list[LicenseRule]:
    """Parse lines of kind, comma-separated keywords and pattern, under ``[label]`` headers."""
    rules, label = [], ""
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            label = line.strip("[]")
        elif line and not line.startswith("#"):
            kind, keywords, pattern = line.split(maxsplit=2)
            rules.append(LicenseRule(label, kind, tuple(keywords.split(",")), pattern))
    return rules


def load_builtin_rules() -> list[LicenseRule]:
    """Load the rules bundled with the library, in file order."""
    rules_file = resources.files(__package__).joinpath("rules", "licenses.txt")
    return parse_rules(rules_file.read_text(encoding="utf-8"))


def _extract_required_words(pattern: str) -> set[str]:
    """Return the literal words outside all groups and alternations."""

    def mask_group(group: re.Match) -> str:
        # Keep a leading or trailing space shared by all branches, so the adjacent word stays whole.
        branches = group[0][1:-1].split("|")
        leading_space = all(b[:1] == " " for b in branches)
        trailing_space = all(b[-1:] == " " for b in branches)
        return " " * leading_space + "_" + " " * trailing_space

    pattern = re.sub(r"\)(\?|\{[\d,]+\})", ")", pattern)
    while "(" in pattern:
        pattern = _INNERMOST_GROUP_PATTERN.sub(mask_group, pattern)
    return set() if "|" in pattern else set(filter(str.isalnum, pattern.split()))
