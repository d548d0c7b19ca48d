"""A hidden Markov language model for scoring texts.

Every word comes from one of a few latent states, and states follow each other
with fixed probabilities. Baum-Welch rounds over all texts train the model; the
scaled forward recursion then gives the exact likelihood of a whole text.

Every word of the training texts has its own emission probabilities. Texts are
packed into blocks. In each round a block sends its words' expected emissions to
buckets by hash; a bucket adds them up and answers each block with the sums of
the words it sent. The most common words take a shorter way with the same sums:
tasks add them up before they send them and get them back by broadcast. Their
number is fixed, so what a task holds does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.llm.rows import Shared, stored
from sparkids.llm.words import mix, slices, split_words
from sparkids.session import shuffle_partitions, workspace
from sparkids.sources.buckets import save_bucketed

STATES = 8
ROUNDS = 10
COMMON_WORDS = 200_000
UNSEEN = 0.1
BLOCK_BYTES = 4 << 20
# Tokens in a piece of a text, and pieces that are worked on side by side.
PIECE = 256
TOGETHER = 1024
# Steps after which the recursions are scaled; single precision allows for more.
_SCALED = 4
# Steps after which the ways from different first states are compared.
_COMPARED = 16

_END = np.uint64(0x5BF03635D1B2C8A7)
_MESSAGE = "bucket int, block long, words binary, sums binary"
# Instead of a block: sums of common words, and the finished sums of all others.
_COMMON, _TABLE = -1, -2
# Instead of a bucket: transitions, starts and sums over all words.
_TOTALS = -1
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class Lexicon:
    """``total`` tokens and ``distinct`` ones; hashes and counts of the common
    words in the order of the hashes."""

    total: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are common, and the places of those."""
        if not len(self.hashes):
            return np.zeros(len(words), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        common = self.hashes[at] == words
        return common, at[common]


@dataclass
class MarkovModel:
    """``emits`` has the expected emissions of common words and ``others`` those
    of all other words; ``mass`` is what they are divided by."""

    lexicon: Lexicon
    start: np.ndarray
    moves: np.ndarray
    mass: np.ndarray
    emits: np.ndarray
    others: DataFrame | None


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, an end after each text, and each text's first."""
    words = split_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], _END, np.uint64)
    out[np.arange(len(words.hash)) + words.text_of()] = words.hash
    return out, first


def _to_planes(x: np.ndarray) -> bytes:
    """Numbers of four bytes, first bytes of all before second ones, which compresses better."""
    return np.ascontiguousarray(x).reshape(-1).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).reshape(-1).view(kind)


def _blocks(docs: DataFrame, id: Column, text: str) -> DataFrame:
    """Texts in blocks: the distinct words of a block in order, the place of each
    token's word among them (compressed, byte by byte), and each text's first token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                tokens, first = _tokens(part.column("text"))
                words, places = np.unique(tokens, return_inverse=True)
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("id"))
                coded = pa.compress(_to_planes(places.astype(np.int32)), "zstd", asbytes=True)
                packed = [pa.array([x], pa.binary()) for x in (words.tobytes(), coded, first.astype(np.int64).tobytes())]
                yield pa.RecordBatch.from_arrays([ids, *packed], ["ids", "words", "places", "first"])

    rows = docs.select(id.alias("id"), F.col(text).alias("text"))
    schema = T.StructType().add("ids", T.ArrayType(rows.schema["id"].dataType)).add("words", "binary").add("places", "binary").add("first", "binary")
    return rows.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


def _read(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, ...]:
    words, coded, first = (batch.column(name)[row].as_buffer() for name in ("words", "places", "first"))
    first = np.frombuffer(first, np.int64)
    return np.frombuffer(words, np.uint64), _from_planes(pa.decompress(coded, 4 * int(first[-1]), "zstd"), np.int32), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            words, places, _ = _read(batch, row)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.bincount(places))], ["token", "n"])


def _lexicon(blocks: DataFrame) -> Lexicon:
    """Common words are as many of the most frequent ones as ``COMMON_WORDS``
    has room for, words of equal count together."""
    counts = stored(blocks.select("words", "places", "first").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "markov")
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow()
    n, words = sizes["n"].to_numpy(), sizes["words"].to_numpy()
    order = np.argsort(-n)
    fit = n[order][np.cumsum(words[order]) <= COMMON_WORDS]
    common = counts.where(F.col("n") >= int(fit[-1])).toArrow() if len(fit) else counts.limit(0).toArrow()
    hashes = common["token"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(int(n @ words), int(words.sum()), hashes[order], common["n"].to_numpy()[order])


def _side_by_side(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of texts from the longest to the shortest, each token's place
    when first tokens of all texts come first, then second ones and so on, and
    where each of these steps begins."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(sizes), np.int64)
    rank[order] = np.arange(len(sizes))
    step = np.arange(first[-1], dtype=np.int32) - np.repeat(first[:-1].astype(np.int32), sizes)
    begin = np.r_[0, np.cumsum(np.bincount(step))]
    return order, begin.astype(np.int32)[step] + np.repeat(rank.astype(np.int32), sizes), begin


def _together(places: np.ndarray, shares: np.ndarray, low: np.ndarray, size: np.ndarray, pieces: np.ndarray) -> Iterator[tuple]:
    """Groups of pieces, the longest first, their tokens' words and the states'
    shares in these, first tokens of all pieces before second ones, and where each
    of these steps begins."""
    for i in range(0, len(pieces), TOGETHER):
        group = pieces[i : i + TOGETHER]
        group = group[np.argsort(-size[group], kind="stable")]
        width = np.searchsorted(-size[group], -np.arange(size[group[0]]), "left")
        steps = np.r_[0, np.cumsum(width)]
        rank = np.arange(steps[-1]) - np.repeat(steps[:-1], width)
        words = places[low[group][rank] + np.repeat(np.arange(len(width)), width)].astype(np.int64)
        yield group, words, shares.take(words, axis=0), steps.tolist()


def _through(groups: Iterator[tuple], pieces: int, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece and state at its first token, the states after its last one in
    proportion, and the logarithm of their weight.

    Where a text stands soon no longer depends on where it began. Once that holds for
    all pieces of a group, one row goes on for all first states.
    """
    states = len(moves)
    ones = np.ones((states, 1), np.float32)
    ends, weight = np.empty((states, pieces, states), np.float32), np.empty((states, pieces))
    for group, _, ahead, steps in groups:
        now = np.eye(states, dtype=np.float32)[:, None] * ahead[: steps[1]]
        moved, logs, going = np.empty_like(now), np.zeros(now.shape[:2]), len(group)
        for k, (low, high) in enumerate(zip(steps[1:-1], steps[2:], strict=True), 1):
            row, n = now[:, : high - low], high - low
            np.matmul(row, moves, out=moved[:, :n])
            np.multiply(moved[:, :n], ahead[low:high], out=row)
            if not k % _SCALED:
                scale = row @ ones
                row /= scale
                logs[:, :n] += np.log(scale[..., 0])
                if not k % _COMPARED and len(now) > 1 and np.ptp(row, axis=0).max() < 1e-6:
                    ends[:, group[n:]] = now[:, n:]
                    now, moved, going = row[:1].copy(), moved[:1].copy(), n
        ends[:, group[:going]], weight[:, group] = now, logs
    return ends, weight


def _chances(x: np.ndarray, logs: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        logs = np.log(x) + logs
    return np.exp(logs - logs.max(axis=1, keepdims=True))


def _expect(places: np.ndarray, first: np.ndarray, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected starts, transitions and emissions of whole texts.

    Texts are cut into pieces of ``PIECE`` tokens. What enters a piece from both sides
    is worked out first, from what each piece makes of any state. Then all pieces can
    be finished side by side, ``TOGETHER`` at a time, with the same result as whole
    texts. So memory for states grows neither with the block nor with a text.

    Only proportions matter here: a word's chances are scaled to add up to 1, and
    both recursions are scaled alike once in every few steps.
    """
    states = len(start)
    moves32, back32, ones = (np.ascontiguousarray(x, np.float32) for x in (moves, moves.T, np.ones((states, 1))))
    shares = emits.astype(np.float32)
    shares /= shares @ ones
    counts = -(-np.diff(first) // PIECE)
    head, text = np.r_[0, np.cumsum(counts)], np.repeat(np.arange(len(counts)), counts)
    low = first[text] + (np.arange(head[-1]) - head[text]) * PIECE
    size = np.minimum(PIECE, first[text + 1] - low)
    # States at a piece's first token before its word is seen, at the token before, and chances of all that follows.
    enter, before, beyond = np.repeat(start[None], len(low), 0), np.zeros((len(low), states)), np.ones((len(low), states))
    if len(low) > len(counts):
        ends, weight = _through(_together(places, shares, low, size, np.flatnonzero(counts[text] > 1)), len(low), moves32)
        order = np.argsort(-counts, kind="stable")
        later = [head[order[: np.searchsorted(-counts[order], -k, "left")]] + k for k in range(1, counts.max())]
        for at in later:
            left = np.einsum("ni,inj->nj", _chances(enter[at - 1], weight[:, at - 1].T), ends[:, at - 1])
            before[at] = left / left.sum(axis=1, keepdims=True)
            enter[at] = before[at] @ moves
        for at in later[::-1]:
            right = _chances(np.einsum("inj,nj->ni", ends[:, at], beyond[at]), weight[:, at].T) @ moves.T
            beyond[at - 1] = right / right.sum(axis=1, keepdims=True)
    begun, moved, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((states, len(emits)))
    for group, words, ahead, steps in _together(places, shares, low, size, np.arange(len(low))):
        alpha, beta, scales = np.empty_like(ahead), np.empty_like(ahead), {}
        row = alpha[: steps[1]]
        row[:] = enter[group] * ahead[: steps[1]]
        for k, (a, b) in enumerate(zip(steps[1:-1], steps[2:], strict=True), 1):
            now = alpha[a:b]
            np.matmul(row[: b - a], moves32, out=now)
            now *= ahead[a:b]
            if not k % _SCALED:
                scales[k] = now @ ones
                now /= scales[k]
            row = now
        last = np.asarray(steps)[size[group] - 1] + np.arange(len(group))
        beta[last] = beyond[group] / (alpha[last] * beyond[group]).sum(axis=1, keepdims=True)
        for k in range(len(steps) - 2, 0, -1):
            part = ahead[steps[k] : steps[k + 1]]
            part *= beta[steps[k] : steps[k + 1]]
            if k in scales:
                part /= scales[k]
            np.matmul(part, back32, out=beta[steps[k - 1] :][: len(part)])
        ahead[: steps[1]] *= beta[: steps[1]]
        beta *= alpha
        moved += before[group].T @ ahead[: steps[1]]
        for a, b, c in zip(steps[:-2], steps[1:-1], steps[2:], strict=True):
            moved += alpha[a : a + c - b].T @ ahead[b:c]
        begun += beta[: steps[1]][low[group] == first[text[group]]].sum(axis=0, dtype=float)
        for k in range(states):
            emitted[k] += np.bincount(words, beta[:, k], len(emits))
    return begun, moves * moved, emitted.T


def _likelihood(places: np.ndarray, first: np.ndarray, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> np.ndarray:
    """The natural logarithm of each text's probability, by the forward recursion
    over all texts side by side."""
    order, at, begin = _side_by_side(first)
    seen = np.empty(len(places), np.int64)
    seen[at] = places
    total, now = np.zeros(len(order)), None
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        now = (start if now is None else now[: b - a] @ moves) * emits[seen[a:b]]
        scale = now.sum(axis=1)
        total[: b - a] += np.log(scale)
        now = now / scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def _messages(block: int, words: np.ndarray, sums: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Words in order and their sums, cut by bucket; buckets are ranges of hashes."""
    home = ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    edges = np.searchsorted(home, np.arange(buckets + 1))
    sums = sums.astype(np.float32, copy=False)
    return _rows([(k, block, words[a:b], sums[a:b]) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    bucket, block, words, sums = zip(*rows, strict=True) if rows else [()] * 4
    packed = [pa.array([x.tobytes() for x in words], pa.binary()), pa.array([_to_planes(x) for x in sums], pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(block, pa.int64()), *packed], ["bucket", "block", "words", "sums"])


def _add_up(width: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    def add(messages: pa.Table) -> pa.Table:
        """Sum the messages of one bucket by word. Each block gets the sums of the
        words it sent, or after the ``last`` round one row keeps them all."""
        bucket, blocks = messages["bucket"][0].as_py(), messages["block"].to_pylist()
        words = [np.frombuffer(x.as_buffer(), np.uint64) for x in messages["words"]]
        sums = np.concatenate([_from_planes(x.as_buffer(), np.float32) for x in messages["sums"]]).reshape(-1, width)
        keys, at = np.unique(np.concatenate(words), return_inverse=True)
        total = np.stack([np.bincount(at, sums[:, k], len(keys)) for k in range(width)], axis=1).astype(np.float32)
        common, out, end = np.zeros(len(keys), bool), [], 0
        for block, own in zip(blocks, words, strict=True):
            mine, end = at[end : end + len(own)], end + len(own)
            if block == _COMMON:
                common[mine] = True
            elif block >= 0 and not last:
                out.append((bucket, block, own[:0], total[mine]))
        if common.any():
            out.append((bucket, _COMMON, keys[common], total[common]))
        if last and not common.all():
            out.append((bucket, _TABLE, keys[~common], total[~common]))
        return pa.Table.from_batches([_rows(out)])

    return add


def _answered(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with the sums of their words that are not common, in order."""
    parts = F.sort_array(F.collect_list(F.struct("bucket", "sums")))
    return blocks.join(answers.where("block >= 0").groupBy("block").agg(parts["sums"].alias("sums")), "block", "left")


def _emissions(batch: pa.RecordBatch, row: int, common: np.ndarray, at: np.ndarray, emits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected emissions of a block's words, and the last of ``width`` sums of those
    not common: after training, their counts."""
    parts = [_from_planes(x, np.float32) for x in batch.column("sums")[row].as_py() or []]
    others = np.concatenate([np.zeros(0, np.float32), *parts]).reshape(-1, width)
    out = np.empty((len(common), emits.shape[1]))
    out[common], out[~common] = emits[at], others[:, : emits.shape[1]]
    return out, others[:, -1]


def _first_guess(words: np.ndarray, states: int) -> np.ndarray:
    """Factors from 0.5 to 1.5 that depend on the word and state only."""
    seeds = np.arange(1, states + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return 0.5 + mix(words[:, None] ^ seeds) / 2.0**64


def _round(blocks: DataFrame, lexicon, shared, states: int, last: bool) -> DataFrame:
    """The messages of one Baum-Welch round, added up. Both ``lexicon`` and the
    model, ``shared``, are broadcast. Without a model, words are dealt to the
    states by their counts and the first guess. The ``last`` round adds up the words'
    counts, too."""
    buckets, width = shuffle_partitions(blocks.sparkSession), states + last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lexicon.value
        sums, totals = np.zeros((len(known.hashes), width), np.float32), np.zeros((states + 2, width))
        for batch in batches:
            for row in range(len(batch)):
                words, places, first = _read(batch, row)
                common, at = known.look_up(words)
                n = np.bincount(places)
                if shared.value is None:
                    emitted = n[:, None] * _first_guess(words, states)
                else:
                    start, moves, mass, emits = shared.value
                    chance = (_emissions(batch, row, common, at, emits, states)[0] + UNSEEN / states) / mass
                    begun, moved, emitted = _expect(places, first, start, moves, chance)
                    totals[:-1, :states] += np.r_[moved, begun[None]]
                totals[-1, :states] += emitted.sum(axis=0)
                if last:
                    emitted = np.c_[emitted, n]
                sums[at] += emitted[common]
                yield _messages(batch.column("block")[row].as_py(), words[~common], emitted[~common], buckets)
        seen = sums.any(axis=1)
        yield _messages(_COMMON, known.hashes[seen], sums[seen], buckets)
        yield _rows([(_TOTALS, _COMMON, np.arange(states + 2, dtype=np.uint64), totals.astype(np.float32))])

    return blocks.mapInArrow(run, _MESSAGE).groupBy("bucket").applyInArrow(_add_up(width, last), _MESSAGE)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def fit_markov(docs: DataFrame, text: str = "text", states: int = STATES) -> MarkovModel:
    """Train on all texts; null counts as empty, which is one end token."""
    spark = docs.sparkSession
    packed = workspace(spark, "markov")
    # In buckets by block, so that no round shuffles the blocks to their answers.
    blocks = save_bucketed(_blocks(docs, F.lit(0), text).drop("ids"), packed, ["block"])
    lexicon = _lexicon(blocks)
    start, moves = np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    smooth = UNSEEN / states * (lexicon.distinct + 1)
    if not lexicon.total:
        return MarkovModel(lexicon, start, moves, np.full(states, smooth), np.zeros((0, states)), None)
    known = Shared(spark, lexicon)
    model, answers, old = None, None, None
    clean_up = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")  # no round reads the shuffles of another
    try:
        for k in range(ROUNDS + 1):
            path = workspace(spark, "markov")
            given = blocks.withColumn("sums", F.lit(None).cast("array<binary>")) if answers is None else _answered(blocks, answers)
            shared = Shared(spark, model)
            _round(given, known, shared, states, k == ROUNDS).write.parquet(path)
            shared.destroy()
            if old:
                _remove(spark, old)
            answers, old = spark.read.schema(_MESSAGE).parquet(path), path
            emits = np.zeros((len(lexicon.hashes), states), np.float32)
            for row in answers.where(F.col("block") == _COMMON).toArrow().to_pylist():
                words, sums = np.frombuffer(row["words"], np.uint64), _from_planes(row["sums"], np.float32).reshape(-1, states + (k == ROUNDS))[:, :states]
                if row["bucket"] == _TOTALS:
                    totals = sums.astype(float)
                else:
                    emits[np.searchsorted(lexicon.hashes, words)] = sums
            if k:
                moved, begun = totals[:states] + 0.01, totals[states] + 0.01
                start, moves = begun / begun.sum(), moved / moved.sum(axis=1, keepdims=True)
            model = start, moves, totals[-1] + smooth, emits
    finally:
        spark.conf.set(_CLEAN_UP, clean_up)
    known.destroy()
    _remove(spark, packed)
    _remove(spark, f"{packed}.layout")
    return MarkovModel(lexicon, *model, answers.where(F.col("block") == _TABLE))


def score_texts(docs: DataFrame, model: MarkovModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row ``id``, ``n_tokens``, ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (the sum of the tokens' logarithmic
    frequencies, smoothed) and ``score`` (the model's), to base 10.

    Tokens are words between ASCII white space with A-Z folded, and an end. Null
    and empty texts have the end only. A model trained on nothing gives every
    token the same chance.
    """
    states, buckets = len(model.start), shuffle_partitions(docs.sparkSession)
    shared = Shared(docs.sparkSession, (model.lexicon, model.start, model.moves, model.mass, model.emits))
    blocks = stored(_blocks(docs, F.col(id), text), "markov")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words = np.frombuffer(batch.column("words")[row].as_buffer(), np.uint64)
                words = words[~shared.value[0].look_up(words)[0]]
                yield _messages(batch.column("block")[row].as_py(), words, np.zeros((len(words), states + 1)), buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, start, moves, mass, emits = shared.value
        all_mass = lexicon.total + UNSEEN * (lexicon.distinct + 1)
        for batch in batches:
            for row in range(len(batch)):
                words, places, first = _read(batch, row)
                common, at = lexicon.look_up(words)
                chance, counts = _emissions(batch, row, common, at, emits, states + 1)
                n = np.empty(len(words))
                n[common], n[~common] = lexicon.counts[at], counts
                add = lambda x: np.add.reduceat(x[places], first[:-1])
                score = _likelihood(places, first, start, moves, (chance + UNSEEN / states) / mass) / np.log(10)
                measures = [np.diff(first), add((n > 0).astype(np.int64)), np.full(len(score), lexicon.total), add(np.log10((n + UNSEEN) / all_mass)), score]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, *map(pa.array, measures)], schema.names)

    schema = docs.select(id).schema.add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long").add("base_score", "double").add("score", "double")
    messages = blocks.select("block", "words").mapInArrow(ask, _MESSAGE)
    if model.others is not None:
        messages = messages.union(model.others)
    answers = messages.groupBy("bucket").applyInArrow(_add_up(states + 1, False), _MESSAGE)
    return _answered(blocks, answers).mapInArrow(run, schema)
