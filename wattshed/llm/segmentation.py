"""SentencePiece encoding with segmentations sampled without replacement, and decoding.

Uses the Gumbel-top-k trick (Kool et al., 2019): adding Gumbel noise to the log probabilities of all
segmentations and taking the top k samples them without replacement. An A* search finds the top k
without enumerating the rest. Its priority queue holds sets of segmentations, each ranked by its
maximum perturbed score. That maximum is itself Gumbel-distributed around the set's total log
probability, which the lattice gives exactly, so every set the search expands yields a sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from wattshed.errors import SettingsError
from wattshed.llm import text
from wattshed.llm.lattice import Lattice, Path, Vocabulary

_SAMPLES_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, is_lossless boolean"
_EMPTY_PATH = Path(np.zeros(0, np.int32), np.zeros(0))


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int = 2,
    sharpness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `n_samples` distinct segmentations of each full text in `docs` (`doc_id`, `text`).

    A segmentation's probability is proportional to the product of its piece probabilities, raised
    to `sharpness` (the inverse temperature). Returns one row per sample with `doc_id`, `sample`
    (0-based, in draw order), `ids`, `log_probability` and `log_inclusion`: the log inclusion
    probability, conditional on the highest unsampled score. Weighting samples by probability over
    inclusion probability gives unbiased estimates of means. `is_lossless` is true if decoding the
    ids reproduces the text.

    Sampling is seeded only by `seed` and `doc_id`, so it is deterministic across partitionings and
    task retries, and duplicate rows get the same samples. Null ids share one seed. A text with fewer
    than `n_samples` segmentations returns all of them, with inclusion probability 1; a null or empty
    text has a single, empty segmentation. Other columns are ignored, and empty input gives empty
    output. Each text is encoded in a single task, using about 100 bytes of memory per input byte;
    an unbroken 1 MB run of text takes a few seconds.
    """
    if n_samples < 1 or sharpness < 0:
        raise SettingsError(
            "there must be at least one sample, and no negative sharpness"
        )
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slice_batches(batches):
            yield _encode_batch(
                Lattice(vocabulary.value, batch["text"], sharpness), batch, n_samples
            )

    keyed_df = text.select_id_and_text(docs).withColumn(
        "key", xxhash64(lit(seed), "doc_id")
    )
    return keyed_df.mapInArrow(encode, f"{text.id_column_ddl(docs)}, {_SAMPLES_SCHEMA}")


def decode_segmentations(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` column into a `text` column, replacing any existing one.

    A null `ids` array gives a null text. Control ids, null elements and out-of-vocabulary ids are
    skipped, and invalid UTF-8 bytes become the Unicode replacement character.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(ids).cast(pa.binary())

    decoded = arrow_udf(decode, "binary")("ids")
    return df.withColumn("text", make_valid_utf8(decoded.cast("string")))


def _encode_batch(
    lattice: Lattice, batch: pa.RecordBatch, n_samples: int
) -> pa.RecordBatch:
    rngs = [
        np.random.default_rng(key) for key in batch["key"].to_numpy().view(np.uint64)
    ]
    sizes = np.diff(lattice.bounds)
    # Whichever set the search expands next, the suffix of its best path is distributed like that of
    # a fresh random path. Presample those paths for the whole batch at once.
    suffix_samples = [
        lattice.sample(
            np.concatenate([rng.random(size) for rng, size in zip(rngs, sizes)])
        )
        for _ in range(n_samples)
    ]
    results = [
        search(lattice, start, end, suffix_samples, rng)
        for start, end, rng in zip(lattice.bounds, lattice.bounds[1:], rngs)
    ]
    n_paths = [len(paths) for paths, _ in results]
    doc_index = np.repeat(np.arange(len(batch)), n_paths)
    paths = [path for doc_paths, _ in results for path in doc_paths]
    offsets = text.sizes_to_bounds([len(path.ids) for path in paths])
    ids = pa.ListArray.from_arrays(
        offsets, np.concatenate([path.ids for path in paths])
    )
    log_probability = np.array([path.log_chances.sum() for path in paths])
    threshold = np.array([threshold for _, threshold in results])[doc_index]
    original_texts = (
        batch["text"].cast(pa.large_binary()).fill_null(b"").take(doc_index)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "sample": (
                np.arange(len(doc_index)) - text.sizes_to_bounds(n_paths)[doc_index]
            ).astype(np.int32),
            "ids": ids,
            "log_probability": log_probability,
            "log_inclusion": _gumbel_log_survival(log_probability - threshold),
            "is_lossless": pc.equal(lattice.vocabulary.decode(ids), original_texts),
        }
    )


def _gumbel_log_survival(location: np.ndarray) -> np.ndarray:
    """Return log P(G > 0) for a Gumbel variable G with the given location."""
    exact = np.log(-np.expm1(-np.exp(np.clip(location, -40, 40))))
    return np.where(location < -40, location, exact)


@dataclass(order=True)
class _Branch:
    """The set of paths that share the first `n_steps` of `path` and whose next piece is not `banned`.

    `cost` is the negated maximum perturbed log probability in the set.
    """

    cost: float
    path: Path = field(compare=False)
    n_steps: int = field(compare=False)
    banned: tuple[int, ...] = field(compare=False)


def search(
    lattice: Lattice,
    start: int,
    end: int,
    suffix_samples: Sequence[tuple[Path, np.ndarray]],
    rng: np.random.Generator,
) -> tuple[list[Path], float]:
    """Return the top-k paths between two offsets by perturbed score, and the next-highest score.

    k is the number of `suffix_samples`.
    """
    if start == end:
        return [_EMPTY_PATH], -np.inf
    heap = [_Branch(-rng.gumbel(), _EMPTY_PATH, 0, ())]
    paths = []
    while heap and len(paths) < len(suffix_samples):
        branch = heapq.heappop(heap)
        path, log_remaining_mass = _sample_branch_path(
            lattice, branch, start, end, suffix_samples[len(paths)], rng
        )
        paths.append(path)

        # Partition the branch's remaining paths by the step at which they diverge from this path.
        log_probs = path.log_chances
        with np.errstate(divide="ignore"):
            log_mass = np.log(-np.expm1(log_probs[branch.n_steps :]))
        log_mass[0] = log_remaining_mass
        log_mass += (np.cumsum(log_probs) - log_probs)[branch.n_steps :]
        costs = np.log(rng.standard_exponential(len(log_mass))) - log_mass
        n_candidates = min(len(suffix_samples) - len(paths) + 1, len(costs))
        for i in np.argpartition(costs, n_candidates - 1)[:n_candidates].tolist():
            if costs[i] < np.inf:
                step = branch.n_steps + i
                banned = (path.ids[step], *(branch.banned if i == 0 else ()))
                # Truncate the subset's Gumbel variable at the score of the path just sampled.
                cost = np.logaddexp(branch.cost, costs[i])
                heapq.heappush(heap, _Branch(cost, path, step, banned))
    return paths, -heap[0].cost if heap else -np.inf


def _sample_branch_path(
    lattice: Lattice,
    branch: _Branch,
    start: int,
    end: int,
    suffix_sample: tuple[Path, np.ndarray],
    rng: np.random.Generator,
) -> tuple[Path, float]:
    """Sample a path from a branch; also return the log mass of untried pieces at the branch point.

    The path after an offset is independent of the path before it (the Markov property). Pieces are
    therefore sampled one by one only until the path reaches an offset in `suffix_sample`, whose
    remainder is reused. This happens no later than the end of the current chunk.
    """
    ids = [branch.path.ids[: branch.n_steps]]
    log_probs = [branch.path.log_chances[: branch.n_steps]]
    offset, (presampled, offsets) = (
        start + lattice.vocabulary.sizes[ids[0]].sum(),
        suffix_sample,
    )
    banned, untried_log_probs = branch.banned, []
    while offset < end and not (
        untried_log_probs and text.find_sorted(offsets, offset)[1]
    ):
        choices = lattice.choices(offset)
        masked_log_probs = np.where(
            [id_ in banned for id_ in choices.ids], -np.inf, choices.log_chances
        )
        choice = (masked_log_probs + rng.gumbel(size=len(masked_log_probs))).argmax()
        ids.append(choices.ids[choice : choice + 1])
        log_probs.append(choices.log_chances[choice : choice + 1])
        masked_log_probs[choice] = -np.inf
        untried_log_probs.append(masked_log_probs)
        offset, banned = offset + lattice.vocabulary.sizes[choices.ids[choice]], ()
    suffix = slice(*offsets.searchsorted([offset, end]))
    path = Path(
        np.concatenate([*ids, presampled.ids[suffix]]),
        np.concatenate([*log_probs, presampled.log_chances[suffix]]),
    )
    return path, np.logaddexp.reduce(untried_log_probs[0])
