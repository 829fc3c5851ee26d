"""Detect licence statements using prioritised regex rules.

Running hundreds of regexes on every text would be too slow. Each rule declares keywords, at least one of which
appears in every match. A single vectorised keyword pre-filter determines which rules to run on each text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterloom.llm.documents import select_id_and_text
from meterloom.llm.license_rules import RULES, Rule
from meterloom.llm.tasks import Columns, map_texts
from meterloom.llm.words import Words, binary_array, build_byte_table

_WORD_BYTE_TABLE = build_byte_table(
    rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", lower_case=True
)
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, detections array<struct<"
    "first_word: bigint, end_word: bigint, rule: int, label: string, priority: int, suppressed: boolean>>"
)


class Detection(NamedTuple):
    first_word: int
    end_word: int
    rule: int
    label: str
    priority: int
    suppressed: bool = False


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Match the rules against each document's full ``text`` without a shuffle.

    Text is tokenised into runs of digits, letters and non-ASCII characters, with A-Z lower-cased, so punctuation
    and line breaks do not prevent a match.

    Returns one row per input row, regardless of its id, with ``doc_id``, ``n_words`` and all ``detections`` in text
    order. Each detection has a zero-based word span ``[first_word, end_word)``, a ``rule`` index, a ``label``, a
    ``priority`` and a ``suppressed`` flag set by ``resolve_overlaps``. Null text is treated as empty.
    """
    return map_texts(select_id_and_text(docs), LicenseScanner(rules).scan, _SCAN_SCHEMA)


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Suppress detections that overlap an accepted one of higher priority or are contained in one of equal priority.

    For example, "GNU Lesser General Public License" does not also count as the General Public License. When
    detections have the same span and priority, the earlier rule takes precedence.
    """
    resolved, accepted_by_word = [], defaultdict(list)
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.first_word - d.end_word, d.rule)
    ):
        span = range(detection.first_word, detection.end_word)
        suppressed = any(
            other.priority > detection.priority
            or (other.first_word <= span.start and span.stop <= other.end_word)
            for word_idx in span
            for other in accepted_by_word[word_idx]
        )
        if not suppressed:
            for word_idx in span:
                accepted_by_word[word_idx].append(detection)
        resolved.append(detection._replace(suppressed=suppressed))
    return sorted(resolved)


class LicenseScanner:
    """A scanner that indexes rules by keyword and lazily compiles their patterns."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules, self._patterns = list(rules), {}
        keyword_index = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.split():
                keyword_index[f"{keyword} ".encode()].append(rule_id)
        self._keywords = pa.array(list(keyword_index), pa.binary())
        self._gated = list(keyword_index.values())

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], _WORD_BYTE_TABLE)
        keyword_ids = (
            pc.index_in(binary_array(words.data, words.offsets), self._keywords)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(keyword_ids >= 0)
        candidate_rules = defaultdict(set)
        for row, keyword_id in set(
            zip(words.text_of(hits).tolist(), keyword_ids[hits].tolist(), strict=True)
        ):
            candidate_rules[row].update(self._gated[keyword_id])

        detections = [[] for _ in range(len(batch))]
        for row, rule_ids in candidate_rules.items():
            offsets = words.offsets[words.first[row] : words.first[row + 1] + 1]
            text, offsets = (
                b" " + words.data[offsets[0] : offsets[-1]].tobytes(),
                offsets - offsets[0],
            )
            detections[row] = resolve_overlaps(
                d for rule_id in rule_ids for d in self._run(rule_id, text, offsets)
            )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "detections": detections,
        }

    def _run(
        self, rule_id: int, text: bytes, space_offsets: np.ndarray
    ) -> Iterator[Detection]:
        """Yield a rule's whole-word matches. Each word in ``text`` must be enclosed by spaces at ``space_offsets``."""
        rule = self._rules[rule_id]
        if rule_id not in self._patterns:
            self._patterns[rule_id] = re.compile(f" (?:{rule.pattern})(?= )".encode())
        for match in self._patterns[rule_id].finditer(text):
            first_word, end_word = space_offsets.searchsorted(match.span()).tolist()
            label_args = [(group or b"0").decode() for group in match.groups()]
            yield Detection(
                first_word,
                end_word,
                rule_id,
                rule.label.format(*label_args),
                rule.priority,
            )
