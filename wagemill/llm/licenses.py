"""Licence detection using ordered signature rules.

Text is normalised to lowercase words so that line breaks, comment markers and punctuation do not affect matching.
A single Aho-Corasick pass prefilters the rules by keyword, and only those rules' patterns are run. A detection
contained in another of equal or higher priority is then suppressed, such as "CC BY" inside "CC BY-NC".
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagemill.llm import tasks
from wagemill.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

RULES_FILE = Path(__file__).with_name("license_rules.txt")
# Tier for phrases that name a licence family. These detections are reported even when suppressed.
FAMILY = "family"
# Label for rules that only suppress other detections, such as "not licensed under the GPL".
NO_LABEL = "-"

_RESULT_SCHEMA = (
    "n_words bigint, detections array<struct<label: string, tier: string, start: bigint, end: bigint, "
    "suppressed: boolean>>, licenses array<string>, score double"
)


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    tier: str
    priority: int
    confidence: float


class Detection(NamedTuple):
    rule: Rule
    start: int
    end: int


def read_rules(path: str | Path = RULES_FILE) -> list[Rule]:
    """Parse a rules file, preserving rule order. See the header of `RULES_FILE` for the format."""
    rules, fragments, tier = [], {}, None
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        if not line.strip() or line.startswith("#"):
            continue
        label, key, value = re.split(r" {2,}", line.strip(), maxsplit=2)
        value = re.sub(r"<([A-Z]+)>", lambda match: f"(?:{fragments[match[1]]})", value)
        if label == "fragment":
            fragments[key] = value
        elif label == "tier":
            priority, confidence = value.split()
            tier = key, int(priority), float(confidence)
        else:
            rules.append(Rule(label, key, value, *tier))
    return rules


def resolve_overlaps(detections: Iterable[Detection]) -> list[tuple[Detection, bool]]:
    """Return (detection, suppressed) pairs in text order. If span and priority tie, the first takes precedence."""
    max_end_by_priority: dict[int, int] = {}
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (d.start, -d.end, -d.rule.priority)
    ):
        priority = detection.rule.priority
        resolved.append(
            (
                detection,
                any(
                    other_priority >= priority and end >= detection.end
                    for other_priority, end in max_end_by_priority.items()
                ),
            )
        )
        max_end_by_priority[priority] = max(
            max_end_by_priority.get(priority, 0), detection.end
        )
    return resolved


class LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules

    @cached_property
    def _patterns(self) -> list[re.Pattern]:
        return [re.compile(f" (?:{rule.pattern})(?= )") for rule in self.rules]

    @cached_property
    def _keywords(self) -> ahocorasick.Automaton:
        rules_by_keyword = defaultdict(list)
        automaton = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(self.rules):
            rules_by_keyword[rule.keyword.encode().decode("latin-1")].append(rule_idx)
        for keyword, rule_indices in rules_by_keyword.items():
            automaton.add_word(f" {keyword}", rule_indices)
        automaton.make_automaton()
        return automaton

    def _gates(self, words: TokenizedTexts) -> dict[int, set[int]]:
        """Map each matching text's index to the indices of the rules whose keyword occurs at the start of a word."""
        hits = list(self._keywords.iter(words.stream)) if self.rules else []
        text_indices = words.text_of(
            np.searchsorted(words.spaces, [end for end, _ in hits]) - 1
        )
        rules_by_text = defaultdict(set)
        for text_idx, (_, rule_indices) in zip(text_indices.tolist(), hits):
            rules_by_text[text_idx].update(rule_indices)
        return rules_by_text

    def detect(self, phrase: str, rule_indices: Iterable[int]) -> list[Detection]:
        """Match the given rules against `phrase`, which must have a single space before and after each word."""
        detections = []
        for rule_idx in sorted(rule_indices):
            word_idx = position = 0
            for match in self._patterns[rule_idx].finditer(phrase):
                word_idx = word_idx + phrase.count(" ", position, match.start())
                position = match.start()
                detections.append(
                    Detection(
                        self.rules[rule_idx], word_idx, word_idx + match[0].count(" ")
                    )
                )
        return detections

    def scan(self, texts: pa.Array) -> tuple:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        detections = [[]] * len(texts)
        licenses = [[]] * len(texts)
        scores = np.zeros(len(texts))
        for text_idx, rule_indices in self._gates(words).items():
            phrase = (
                words.phrase(words.first[text_idx], words.first[text_idx + 1])
                .encode("latin-1")
                .decode(errors="replace")
            )
            resolved = [
                pair
                for pair in resolve_overlaps(self.detect(phrase, rule_indices))
                if pair[0].rule.label != NO_LABEL
            ]
            unsuppressed_rules = [
                detection.rule for detection, suppressed in resolved if not suppressed
            ]
            licenses[text_idx] = sorted({rule.label for rule in unsuppressed_rules})
            scores[text_idx] = max(
                (rule.confidence for rule in unsuppressed_rules), default=0
            )
            detections[text_idx] = [
                (rule.label, rule.tier, start, end, suppressed)
                for (rule, start, end), suppressed in resolved
                if rule.tier == FAMILY or not suppressed
            ]
        return words.counts, detections, licenses, scores


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `detections`, the unsuppressed `licenses` and their highest confidence `score` to each row.

    Each detection has a `label`, its rule's `tier`, zero-based `start` and `end` word offsets, and a `suppressed`
    flag. Suppressed detections are only reported for licence families. Words are runs of ASCII letters, digits and
    any non-ASCII characters.

    Null text is treated as empty and scores 0, and long text is never truncated. Rows are scanned independently,
    without a shuffle, so duplicates are preserved and empty input gives an empty result. The new columns overwrite
    existing columns of the same name, and all others pass through.
    """
    return tasks.add_text_derived_columns(
        docs,
        text_col,
        _RESULT_SCHEMA,
        LicenseScanner(read_rules() if rules is None else rules).scan,
    )
