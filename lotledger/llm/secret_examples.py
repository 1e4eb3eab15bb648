"""Synthetic labelled findings for training a baseline secret classifier until reviewed findings are available.

All values are randomly generated from known formats, so none is or ever was a working credential.
"""

import json
import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from lotledger.llm import secret_terms as terms

FINDINGS_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
# (prefix, suffix) templates for a named value in config files, code and prose.
_ASSIGNMENT_TEMPLATES = (
    ('{} = "', '"'),
    ("{} = '", "'"),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{} = ", ""),
    ("<{}>", "</"),
    ("--{} ", ""),
)
_MENTION_TEMPLATES = (("{} ", ""), ("{} is ", "."))


class _FindingGenerator(random.Random):
    def chars(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def words(self, min_count: int, max_count: int) -> list[str]:
        """Generate a mix of dictionary words and pronounceable pseudowords that simulate out-of-vocabulary words."""
        return [
            (
                self.choice(terms.DICTIONARY)
                if self.random() < 0.6
                else "".join(
                    self.choice("bdfghlmnrstw") + self.choice("aeiou")
                    for _ in range(self.randint(1, 4))
                )
            )
            for _ in range(self.randint(min_count, max_count))
        ]

    def random_string(self) -> str:
        return self.choice(
            [
                self.chars(_HEX, 32, 40, 64),
                self.chars(self.choice([_HEX, _HEX.upper()]), 24, 32, 40, 48, 64),
                self.chars(_ALPHANUMERIC, *range(20, 65)),
                self.chars(_ALPHANUMERIC + self.choice(["+/", "-_"]), 22, 40, 43, 86)
                + self.choice(["", "=", "=="]),
            ]
        )

    def service_key(self) -> str:
        prefix = self.choice(terms.KEY_PREFIXES)
        if prefix == "-----BEGIN":
            lines = [
                self.chars(_ALPHANUMERIC + "+/", 64) for _ in range(self.randint(1, 4))
            ]
            return "\n".join(
                [f"{prefix} PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
            )
        if prefix == "eyJ":
            return prefix + ".".join(
                self.chars(_ALPHANUMERIC, 33, 43, 70) for _ in range(3)
            )
        if prefix.isupper():
            return prefix + self.chars(string.ascii_uppercase + string.digits, 16)
        return prefix + self.chars(
            _ALPHANUMERIC + self.choice(["", "-_"]), 20, 24, 35, 36, 48
        )

    def password(self) -> str:
        suffix = self.chars(string.digits, 1, 2, 4) + self.chars("!#*", 0, 1)
        word_password = (
            self.choice([str.capitalize, str.lower])("".join(self.words(1, 2))) + suffix
        )
        return self.choice(
            [word_password, self.chars(_ALPHANUMERIC + "!#*&^", *range(8, 21))]
        )

    def identifier(self) -> str:
        words = self.words(3, 6)
        return self.choice(
            [
                self.choice("_-/").join(words)
                + self.choice(["", "", "2", "-2019", "/17"]),
                "_".join(words).upper(),
                words[0]
                + "".join(map(str.capitalize, words[1:]))
                + self.choice(["", "", "V2", "64"]),
            ]
        )

    def number(self) -> str:
        groups = [self.chars(string.digits, 2, 3, 4) for _ in range(self.randint(4, 6))]
        return self.choice(
            [
                self.chars(string.digits, 16, 18, 19, 24),
                "-".join(groups),
                "+" + "-".join(groups),
            ]
        )

    def placeholder(self) -> str:
        words = self.words(1, 2)
        name = self.choice(terms.SECRET_WORDS)
        variable = "_".join([*words, name]).upper()
        return self.choice(
            [
                self.choice("_-").join(["your", *words, name, "here"]),
                self.choice(["${%s}", "$%s", "<%s>", "{{%s}}", "[%s]", "YOUR_%s"])
                % variable,
                self.choice(["", "", *terms.KEY_PREFIXES[1:]])
                + self.choice("xX*0") * self.randint(6, 40),
                ".".join([*words, name]) + self.choice(["", "(", "()", "["]),
                "".join(words),
                self.identifier(),
            ]
        )

    def named(
        self,
        names: list[str],
        templates: tuple[tuple[str, str], ...] = _ASSIGNMENT_TEMPLATES
        + _MENTION_TEMPLATES,
    ) -> tuple[str, str]:
        name = "_".join([*self.words(0, 1), self.choice(names)])
        before, after = self.choice(templates)
        return before.format(self.choice([name, name, name.upper()])), after

    def finding(self) -> dict:
        is_sample = self.random() < 0.06
        bare_context = self.choice([("", ""), ('"', '"'), ('= "', '"'), ("(", ")")])
        secret_context = self.named(terms.SECRET_WORDS)
        public_context = self.named(terms.PUBLIC_WORDS)
        password_contexts = [
            self.named(terms.SECRET_WORDS, _ASSIGNMENT_TEMPLATES),
            ("db://app:", "@host/main"),
            ("password is ", ""),
        ]
        (password_context,) = self.choices(password_contexts, [16, 4, 1])
        cases = [
            (True, self.random_string, secret_context),
            (True, self.random_string, self.choice([secret_context, bare_context])),
            (
                True,
                self.service_key,
                self.choice(
                    [secret_context, public_context, bare_context, bare_context]
                ),
            ),
            (True, self.password, password_context),
            (False, self.random_string, public_context),
            (
                False,
                lambda: str(uuid.UUID(int=self.getrandbits(128))),
                self.choice([public_context, bare_context]),
            ),
            (False, self.placeholder, password_context),
            (
                False,
                self.choice([self.identifier, self.identifier, self.number]),
                self.choice([public_context, bare_context, bare_context]),
            ),
        ]
        is_secret, generate_value, (before, after) = (
            cases[0] if is_sample else self.choice(cases)
        )
        # A key counts as a sample value only if both its surrounding text and its path indicate it.
        sample_markers = [self.choice(terms.SAMPLE_WORDS)] if is_sample else []
        directories = terms.SAMPLE_PATH_WORDS + (
            [] if is_sample else terms.CONFIG_PATH_WORDS + self.words(40, 40)
        )
        return {
            "before": " ".join([*self.words(0, 5), before]),
            "value": generate_value(),
            "after": " ".join([after, *sample_markers, *self.words(0, 4)]),
            "path": "/".join([self.choice(directories), *self.words(0, 2)]),
            "is_secret": is_secret and not is_sample,
        }


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate secrets (keys, tokens, passwords) and hard negatives (digests, ids, numbers, identifiers, placeholders)."""
    generator = _FindingGenerator(seed)
    findings_json = lit(json.dumps([generator.finding() for _ in range(count)]))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(findings_json, f"array<struct<{FINDINGS_SCHEMA}>>"))
    )
