"""PII candidate generation and extraction of format and context features for each span."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_CONTEXT_CHARS = 48
_MAX_CUE_DISTANCE = 9
_NOT_DIGIT = re.compile(r"[^0-9]")
_WORD = re.compile(r"[^\W\d_]+")


def _digits(value: str) -> str:
    return _NOT_DIGIT.sub("", value)


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_card(value: str) -> bool:
    return 13 <= len(digits := _digits(value)) <= 19 and luhn_sum(digits) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >= 2**125
    except ValueError:
        return False


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    digits = _digits(value)
    return (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


def _mixes_letters_and_digits(value: str) -> bool:
    return 0 < len(_digits(value)) < sum(map(str.isalnum, value))


class CandidateGenerator(NamedTuple):
    """A rule that emits matches of `pattern` as candidate spans of one `kind`.

    `gate` is a cheap RE2 prefilter that must match every text that `pattern` matches. `cues` are context keywords
    for the kind. A `certain` generator emits only matches that pass `valid`, and these are PII regardless of context.
    Other generators use the result of `valid` only as a feature.
    """

    kind: str
    gate: str
    pattern: str
    cues: str
    valid: Callable[[str], bool] = bool
    certain: bool = False


_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|key)[\"']? ?[:=] ?"
# Documented access key prefixes of common providers.
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_)"
_AT = r"(?: ?[\[(]at[\])] ?| at | AT )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot | DOT )"

# The lookbehinds and possessive quantifiers are only there to keep matching linear-time on long character runs.
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "email mail contact write",
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        r"\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "ip host",
        _is_ip,
        certain=True,
    ),
    CandidateGenerator(
        "card",
        r"([0-9][ -]?){13}",
        r"[0-9](?:[ -]?[0-9])++",
        "card",
        _is_card,
        certain=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "phone call",
        _is_phone,
        certain=True,
    ),
    CandidateGenerator(
        "account",
        r"([0-9][ -]?){8}",
        r"(?<![0-9])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19})(?![0-9])",
        "card account acct visa mastercard debit credit routing",
        _is_card,
    ),
    CandidateGenerator(
        "local_phone",
        r"([0-9][ ().-]{0,2}){7}",
        r"(?<![0-9])(?:(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])?[0-9]{3,4}[ .-][0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}"
        r"|[0-9]{10,11})(?![0-9])",
        "phone tel telephone call mobile cell fax dial",
        _is_phone,
    ),
    CandidateGenerator(
        "national_id",
        r"([0-9][ -]?){9}",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        "ssn social taxpayer passport",
        _is_social_security_number,
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        "iban bank transfer",
        lambda value: iban_remainder(value) == 1,
    ),
    CandidateGenerator(
        "ipv6",
        r":[0-9A-Fa-f]{0,4}:",
        r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
        "ip ipv host client",
        _is_ipv6,
    ),
    CandidateGenerator(
        "device",
        r"([0-9A-Fa-f]{2}[:-]){5}",
        r"\b[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}\b",
        "mac device adapter",
    ),
    CandidateGenerator(
        "birth_date",
        r"(19|20)[0-9]{2}",
        rf"\b(?:(?:19|20)[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}"
        rf"|(?:(?:[0-9]{{1,2}}[/.]){{2}}|[0-9]{{1,2}} {_MONTH} |{_MONTH} [0-9]{{1,2}}, )(?:19|20)[0-9]{{2}})\b",
        "born birth birthday birthdate dob",
    ),
    CandidateGenerator(
        "spelled_email",
        _DOT,
        rf"(?<![\w.-])[\w.-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        "email mail contact write",
        lambda value: value.lower().endswith(
            ("com", "org", "net", "edu", "gov", "io", "uk", "de", "fr")
        ),
    ),
    CandidateGenerator(
        "access_key",
        _KEY_PREFIX,
        rf"\b{_KEY_PREFIX}[A-Za-z0-9_-]{{16,}}",
        "key token access",
    ),
    CandidateGenerator(
        "secret",
        _SECRET_NAME,
        rf"{_SECRET_NAME}[\"']?\K[^\s\"']{{5,}}[^\s\"'.,;)]",
        "password passwd pwd secret token key",
        _mixes_letters_and_digits,
    ),
    CandidateGenerator(
        "secret",
        r"[0-9][\w+/-]{9}|[\w+/-]{9}[0-9]",
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}",
        "secret token key bearer authorization credential",
        _mixes_letters_and_digits,
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
CERTAIN_KINDS = tuple(generator.kind for generator in GENERATORS if generator.certain)

# Context keywords indicating that a number or code is not PII.
NON_PII_CUES = (
    "order invoice tracking shipment ticket isbn doi sku part serial model version build release released published "
    "updated commit checksum sha hash digest uuid timestamp total price population pages bytes reference ref"
).split()

_PATTERNS = [regex.compile(generator.pattern) for generator in GENERATORS]
_CUES = [frozenset(generator.cues.split()) for generator in GENERATORS]
_ALL_CUES = frozenset().union(*_CUES)
_IMPERSONAL = frozenset(NON_PII_CUES)
_COMBINED_PREFILTER = "|".join(f"(?:{generator.gate})" for generator in GENERATORS)


class Candidate(NamedTuple):
    """A candidate span: the text's index in the batch, the generator's index, and code point offsets."""

    text: int
    generator: int
    start: int
    end: int


def _cue_distance(words: list[str], cues: frozenset[str]) -> int:
    return next(
        (index for index, word in enumerate(words[:_MAX_CUE_DISTANCE]) if word in cues),
        _MAX_CUE_DISTANCE,
    )


def _adjacency_score(context: str) -> int:
    """Score the characters next to a span, nearest first: 2 for an alphanumeric, 1 for a separator then a digit."""
    return (
        2
        if context[:1].isalnum()
        else int(context[:1] in ".,-/:_" and context[1:2].isdigit())
    )


def _extract_features(
    text: str, generator_idx: int, start: int, end: int
) -> list[float]:
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    left_words = _WORD.findall(before.lower())[::-1]
    right_words = _WORD.findall(after.lower())
    cue_dist = _cue_distance(left_words, _CUES[generator_idx])
    non_pii_dist = _cue_distance(left_words, _IMPERSONAL)
    return [
        *(generator_idx == index for index in range(len(GENERATORS))),
        GENERATORS[generator_idx].valid(value),
        len(value),
        sum(map(str.isdigit, value)) / len(value),
        len(value) - sum(map(str.isalnum, value)),
        value.count(" "),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        len(char_freqs) <= 2,
        _adjacency_score(before[::-1]),
        _adjacency_score(after),
        before.rstrip().endswith(("$", "€", "£", "#")),
        before.rstrip(" \"'").endswith((":", "=")),
        cue_dist,
        non_pii_dist,
        non_pii_dist - cue_dist,
        cue_dist - _cue_distance(left_words, _ALL_CUES),
        _cue_distance(right_words, _CUES[generator_idx]),
        _cue_distance(right_words, _IMPERSONAL),
    ]


NUM_FEATURES = len(_extract_features("x", 0, 0, 1))


def generate_candidates(texts: pa.Array) -> tuple[list[Candidate], np.ndarray]:
    """Return all candidate spans and a feature row for each. Spans from different generators may overlap."""
    matched_indices = np.flatnonzero(
        pc.match_substring_regex(texts, _COMBINED_PREFILTER)
    )
    matched_texts = texts.take(matched_indices)
    strings = matched_texts.to_pylist()
    candidates = []
    features = []
    for generator_idx, (generator, pattern) in enumerate(zip(GENERATORS, _PATTERNS)):
        for row in np.flatnonzero(
            pc.match_substring_regex(matched_texts, generator.gate)
        ):
            for match in pattern.finditer(strings[row], concurrent=False):
                if not generator.certain or generator.valid(match[0]):
                    candidates.append(
                        Candidate(
                            int(matched_indices[row]), generator_idx, *match.span()
                        )
                    )
                    features.append(
                        _extract_features(strings[row], generator_idx, *match.span())
                    )
    return candidates, np.array(features, np.float32).reshape(-1, NUM_FEATURES)
