"""Fake language models with failure injection and request recording."""

import json
import uuid
from pathlib import Path

from tabtrail.topics.keyword_model import label_by_keyword
from tabtrail.topics.language_model import TextModel


class RequestRecorder:
    """Factory for fake models that record each request as a file in ``log_dir``."""

    def __init__(self, log_dir: Path):
        self._folder, self._seen = log_dir, set()

    def model(
        self, down_for="\0", refuses="\0", taxonomy=("Chess", "Garden", "Travel")
    ):
        """Create a keyword model that simulates outages and refusals.

        Prompts containing ``down_for`` raise ``ConnectionError``, and prompts containing
        ``refuses`` raise ``ValueError``.
        """
        log_dir = self._folder

        def complete(prompt):
            Path(log_dir, uuid.uuid4().hex).write_text(prompt, encoding="utf-8")
            if down_for in prompt:
                raise ConnectionError("down")
            if refuses in prompt:
                raise ValueError("blocked")
            if "TAXONOMY" in prompt:
                return label_by_keyword(prompt)
            return json.dumps(dict.fromkeys(taxonomy, {}))

        return TextModel(complete, "test", tasks=2, attempts=1)

    def since_last_look(self) -> list[list[str]]:
        """Return one URL list per request recorded since the previous call.

        The outer list is sorted. Requests other than labelling requests have an empty URL list.
        """
        new_files = set(self._folder.iterdir()) - self._seen
        self._seen |= new_files
        prompts = (path.read_text(encoding="utf-8") for path in new_files)
        page_batches = (
            json.loads(p.rpartition("\n")[2]) if "TAXONOMY" in p else []
            for p in prompts
        )
        return sorted([page["url"] for page in batch] for batch in page_batches)
