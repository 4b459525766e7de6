"""Synthetic training data for the PII tagger when no hand-labelled data is available.

Synthetic addresses and numbers in many formats are inserted among words from the corpus, along with
hard negatives such as dates, prices, versions and hashes. The tagger thus learns both the formats
and what ordinary text in this corpus looks like, without ever seeing real PII.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    inline,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from lanewise.llm.batches import map_texts
from lanewise.llm.sampling import hash_sample

# Template placeholders: # is a digit, % a number up to 255, ~ a hex digit, ? a letter or digit,
# * a word and ^ a top-level domain.
PII_FORMATS = {
    "email": (
        "*@*.^",
        "*.*@*.^",
        "*_*##@*.^",
        "*.##@*#.*.^",
        "*+*@*-*.^",
        "*##@*.*.^",
        "*[at]*.^",
        "*.*(at)*(dot)^",
        "* [at] * [dot] ^",
    ),
    "ip": (
        "%.%.%.%",
        "%.%.%.%",
        "%.%.#.%",
        "~~~~:~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~",
        "~~~~:~~~::~~~~:~~",
    ),
    "card": (
        "################",
        "################",
        "###############",
        "#### #### #### ####",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+## ### #######",
        "+###########",
        "(###) ###-####",
        "(###) ### ####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
    ),
    "ssn": ("###-##-####",),
}
NON_PII_FORMATS = (
    "#",
    "##",
    "%",
    "19##",
    "(20##)",
    "#####",
    "#######",
    "#,###,###",
    "$##.##",
    "#.####",
    "#.#",
    "v#.##.#",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:3#:2#",
    "19##-20##",
    "%, %, %",
    "*-#.#",
    "*_*(*)",
    "@*",
    "www.*.^",
    "https://*.^/*/####",
    '* = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"',
    "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "????????????????????????",
)
TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "io",
    "de",
    "fr",
    "es",
    "info",
    "co.uk",
)

# (prefix, suffix) pairs that may surround a value.
DELIMITER_PAIRS = (("", ""),) * 6 + (
    ("", "."),
    ("", ","),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
    ("=", ";"),
)

EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)
EXAMPLES_TYPE = (
    "ARRAY<STRUCT<text STRING, spans ARRAY<STRUCT<kind STRING, start INT, end INT>>>>"
)

EXCERPT_CHARS = 400


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int, example_chars: int, max_excerpts: int = 2_000
) -> DataFrame:
    """Deterministically generate about ``num_examples`` labelled ``(text, spans)`` rows from ``docs``.

    Context words come from at most ``max_excerpts`` documents, sampled by hash.
    """
    text_hash = xxhash64("text")
    start = pmod(text_hash, greatest(length("text") - EXCERPT_CHARS + 1, lit(1))) + 1
    excerpt = substr("text", start, lit(EXCERPT_CHARS))
    candidates = docs.select(text_hash.alias("draw"), excerpt.alias("text"))
    excerpts = (
        hash_sample(candidates, col("draw"), max_excerpts)
        .filter("text != ''")
        .toArrow()
    )
    per_excerpt = num_examples // max(len(excerpts), 1) + 1

    def generate_batch(texts: pa.Array) -> pa.Array:
        generators = (
            _ExampleGenerator(text, example_chars) for text in texts.to_pylist()
        )
        return pa.array(
            [[gen.example() for _ in range(per_excerpt)] for gen in generators],
            pa.list_(EXAMPLE_ARROW_TYPE),
        )

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    excerpts_df = docs.sparkSession.createDataFrame(excerpts).repartition(
        parallelism, "draw"
    )
    return excerpts_df.select(inline(map_texts("text", generate_batch, EXAMPLES_TYPE)))


class _ExampleGenerator:
    """Generates examples from the words of one excerpt, which also serves as the random seed."""

    def __init__(self, excerpt: str, max_chars: int) -> None:
        self.random = random.Random(excerpt)
        self.max_chars = max_chars
        # Drop words that could be part of real PII, as they would be mislabelled as non-PII.
        self.words = [word for word in excerpt.split() if not re.search("[0-9@]", word)]

    def example(self) -> dict:
        text, spans = "", []
        while True:
            kind, value = self._next_item()
            prefix, suffix = (
                self._wrapping() if kind or not value.isalpha() else ("", "")
            )
            start = len(text) + len(prefix)
            if start + len(value) + len(suffix) > self.max_chars:
                return {"text": text[:-1], "spans": spans}
            if kind:
                spans.append((kind, start, start + len(value)))
            text += prefix + value + suffix + self.random.choice(" " * 11 + "\n")

    def _next_item(self) -> tuple[str | None, str]:
        draw = self.random.random()
        if draw < 0.12:
            kind = self.random.choice(list(PII_FORMATS))
            return kind, self._fill(self.random.choice(PII_FORMATS[kind]))
        if draw < 0.24:
            return None, self._fill(self.random.choice(NON_PII_FORMATS))
        if draw < 0.32 or not self.words:
            return None, self._fill("*")
        return None, self.random.choice(self.words)[: self.max_chars // 2]

    def _wrapping(self) -> tuple[str, str]:
        if self.random.random() < 0.1:
            return "", self.random.choice("!?:*#$%&|") * self.random.randint(1, 3)
        return self.random.choice(DELIMITER_PAIRS)

    def _fill(self, template: str) -> str:
        choose = self.random.choice
        generators = {
            "#": lambda: choose(string.digits),
            "%": lambda: str(self.random.randrange(256)),
            "~": lambda: choose("0123456789abcdef"),
            "?": lambda: choose(string.ascii_letters + string.digits),
            "*": self._name,
            "^": lambda: choose(TOP_LEVEL_DOMAINS),
        }
        value = "".join(
            generators[char]() if char in generators else char for char in template
        )
        return choose([str] * 8 + [str.upper, str.title])(value)

    def _name(self) -> str:
        word = re.sub("[^a-z]", "", self.random.choice(self.words or [""]))[:12]
        if len(word) > 1 and self.random.random() < 0.5:
            return word
        return "".join(
            self.random.choices(string.ascii_lowercase, k=self.random.randint(2, 9))
        )
