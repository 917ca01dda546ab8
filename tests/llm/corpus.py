"""Synthetic test documents: generated prose, junk text and edge-case rows."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string"

_SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "vé do gu fä ze bo wi hu".split(),
}
_FUNCTION_WORDS = {"aa": "the of and to in".split(), "bb": "der und die von zu".split()}
# Names that the operators use for their intermediate or output columns.
_CONFLICTING_COLUMNS = (
    "row number id salt key key_0 position range block partition node component_id fingerprint "
    "score predicted spans shard slot label language n counts n_words log_probability draw size "
    "total piece start length ids offset sequence_id is_copy n_rows sample section chunk kept a.b"
).split()


def generate_prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    """Generate sentences from a vocabulary of a few common and many rare words."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        rare_word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        word = rng.choice(_FUNCTION_WORDS[lang]) if rng.random() < 0.4 else rare_word
        word = word.title() if not words or words[-1].strip().endswith(".") else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0])
    return "".join(words).strip()


def generate_junk_text(seed: int, n_words: int = 80) -> str:
    """Generate low-quality text: a navigation menu, all-caps spam or symbol-heavy noise."""
    words = generate_prose(seed, n_words).split()
    return [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)][seed % 3]


LONG_TEXT = generate_prose(-1, 30_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One TWO",
    "a b c a b c a b c",
    "x y\n\nx y\n \n \nx y \nx y",
    "Ünïcode ǅ 漢字 😀 “quoted” \x00 \x1c\x85 ▁mark <|endoftext|> #*$%&|<>",
    "z" * 3000,
    LONG_TEXT,
]
EDGE_CASE_ROWS = [
    *(
        (9000 + n, text, "aa" if n % 2 else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, generate_prose(-2), "aa"),
    (None, None, None),
    *[(9100, generate_prose(-3), "aa")] * 3,
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text, lang) rows, plus columns to expose name collisions."""
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in _CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *(lit("mine").alias(name) for name in extra_columns))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, in no particular order."""
    return [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
