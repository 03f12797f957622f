"""Synthetic labelled sentences for training the default PII detector. None of the values are real.

The examples encode the labelling policy: a value is PII after a cue for its kind, and is not PII after a non-PII cue.
Without a cue, a value is PII only if its format is distinctive, such as 16 digits or a valid IBAN.
"""

import random
import string
from typing import NamedTuple

from wagemill.llm.pii_candidates import GENERATORS, NON_PII_CUES, iban_remainder

# Each template placeholder expands to a random character from its class. `~` expands to a random word.
_CHAR_CLASSES = {
    "#": string.digits,
    "%": "2345678",
    "&": "0123456789abcdef",
    "^": "0123456789ABCDEF",
    "?": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits * 2,
}

# Maps each kind to (templates that are PII without a cue, templates that require a cue).
_VALUE_TEMPLATES = {
    "account": (
        ["#" * 16, "#### #### #### ####", "####-####-####-####"],
        ["#" * 8, "#" * 10, "#" * 12, "#" * 13],
    ),
    "local_phone": (
        [
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "0% ## ## ## ##",
            "0%# #### ####",
        ],
        ["%##-####", "%## ####", "%" + "#" * 9, "0" + "#" * 10],
    ),
    "national_id": (["%##-%#-%###"], ["%##%#%###", "%## %# %###"]),
    "iban": (
        [
            "DE00" + "#" * 18,
            "GB00 WEST #### #### #### ##",
            "FR00 #### #### #### #### #### ###",
        ],
        [],
    ),
    "ipv6": (
        [
            "2001:db8:&&&&:&&&:&&&&:&&&&:&&:&&&&",
            "2001:db8::&&&&:&&&",
            "fe80::&&&&:&&&&:&&&&:&&&&",
        ],
        [],
    ),
    "device": (["&&:&&:&&:&&:&&:&&", "^^-^^-^^-^^-^^-^^"], []),
    "birth_date": (
        [],
        ["19##-0%-1#", "1#/0%/19##", "%.%.200#", "% March 19##", "July 1#, 19##"],
    ),
    "spelled_email": (
        ["~ at ~ dot com", "~.~ [at] ~ [dot] org", "~(at)~(dot)net", "~ AT ~ DOT edu"],
        [],
    ),
    "access_key": (
        [
            "AKIA" + "?" * 16,
            "ghp_" + "*" * 36,
            "sk_live_" + "*" * 24,
            "AIza" + "*" * 35,
        ],
        [],
    ),
    "secret": (
        [],
        [
            "&" * 32,
            "&" * 40,
            "^" * 40,
            "&" * 64,
            "~_#" + "*" * 24,
            "#" + "*" * 42 + "=",
        ],
    ),
}
_HARD_NEGATIVE_TEMPLATES = [
    "1#:%#:%#",
    "19##-20##",
    "19## 20##",
    "0." + "#" * 16,
    "%." + "#" * 9,
    "$" + "#" * 9,
    "#" * 10 + ".##",
    "1" + "0" * 15,
    "0000 0000 0000 0000",
    "AB## #### #### ####",
    "~ at ~ dot ~",
    "~/~/~-~-20##/~/~",
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "AKIA" + "X" * 16,
    "key: ~~",
    "token = ~.~()",
    "password: xxxxxxxx",
]
_ASSIGNMENTS = ['{} = "', "{}=", "{}: ", '"{}": "', "api_{}='"]
_CUE_CONNECTORS = [" ", ": ", " is ", " number ", " no. ", " = ", " me on "]
_ENDINGS = [" ", " ", ". ", ", ", "\n", "!! ", ") "]
_COMMON_WORDS = "the of and to in is was for on with as at by from this that my your our please".split()


class Example(NamedTuple):
    text: str
    spans: list[tuple[str, int, int]]


class _ExampleGenerator(random.Random):
    def word(self) -> str:
        return "".join(
            self.choice("bdfghlmnrstvw") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )

    def prose(self) -> str:
        return "".join(
            self.choice([self.word(), self.choice(_COMMON_WORDS)]) + " "
            for _ in range(self.randint(0, 8))
        )

    def fill(self, template: str) -> str:
        return "".join(
            self.word() if char == "~" else self.choice(_CHAR_CLASSES.get(char, char))
            for char in template
        )

    def cue(self, words: list[str]) -> str:
        return self.choice([str.lower, str.title, str.upper])(
            self.choice(words)
        ) + self.choice(_CUE_CONNECTORS)

    def distraction(self) -> str:
        """Generate distractor text to precede a value: a distant cue, or an unrelated value with its own cue."""
        distant_cue = self.cue(NON_PII_CUES) + " ".join(self.sample(_COMMON_WORDS, 4))
        cues = [
            cue
            for generator in GENERATORS
            if generator.kind in ("email", "ip")
            for cue in generator.cues.split()
        ]
        unrelated_value = self.cue(cues) + self.fill(
            self.choice(["~@~.org", "%#.%#.%.%", "~"])
        )
        return self.choice([distant_cue, unrelated_value, unrelated_value]) + " "

    def sentence(self, prefix: str, value: str, kind: str | None) -> Example:
        before = (
            self.prose() + (self.distraction() if self.random() < 0.25 else "") + prefix
        )
        closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
        after = closing_quote + self.choice(_ENDINGS) + self.prose()
        return Example(
            before + value + after,
            [(kind, len(before), len(before) + len(value))] if kind else [],
        )

    def example(self) -> Example:
        draw = self.random()
        if draw < 0.15:
            return self.sentence(
                "", self.fill(self.choice(_HARD_NEGATIVE_TEMPLATES)), None
            )
        if draw < 0.25:
            prefix = self.choice(_ASSIGNMENTS).format(
                self.choice(["password", "secret", "token", "TOKEN", "key"])
            )
            return self.sentence(
                prefix,
                self.fill(
                    self.choice(["~##!", "#*******", *_VALUE_TEMPLATES["secret"][1]])
                ),
                "secret",
            )
        kind = self.choice([*_VALUE_TEMPLATES, "account", "local_phone"])
        distinctive_templates, ambiguous_templates = _VALUE_TEMPLATES[kind]
        template = self.choice(distinctive_templates + ambiguous_templates)
        value = self.fill(template)
        if kind == "iban":
            value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if draw < 0.5:
            cues = next(
                generator.cues
                for generator in reversed(GENERATORS)
                if generator.kind == kind
            )
            return self.sentence(self.cue(cues.split()), value, kind)
        if draw < 0.7 and ambiguous_templates:
            return self.sentence(self.cue(NON_PII_CUES), value, None)
        return self.sentence(
            "", value, kind if template in distinctive_templates else None
        )


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]
