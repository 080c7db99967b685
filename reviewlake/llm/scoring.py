"""How likely each document is under a language model of the corpus.

Word counts come from all training documents. Documents are dealt into blocks of bounded size; a block
sends its distinct words, packed by hash range, to be summed with those of other blocks, and gets back
the corpus counts of exactly these words. So no task and no driver holds the vocabulary, and a word
that is in every document travels once per block.

A gated recurrent network predicts the next word. Frequent words have places in its output; all
others are predicted by the class of their ending and then by their share of that class in the corpus.
Once these are known, every text is stored as the network's input numbers, two bytes a word, for all later passes.
Copies of the network learn in parallel, one per block, from all training documents. After each round
their weights are averaged and every copy goes on from there, so only one set of weights leaves the tasks.

Defined results: a null or empty text is one token, its end. Words never seen in training share the
probability of one unseen word per class. Words are what stands between ASCII white space, A-Z in lower
case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.batches import Numbers, by_size
from reviewlake.llm.gated_network import CLASS_WORDS, Network

BLOCK_DOCUMENTS = 4000
FREQUENT_WORDS = 32 * CLASS_WORDS
ENDINGS = 32
# Each round reads another part of the training documents; the last one completes them.
ROUNDS = 4
UPDATES_PER_ROUND = 150
# Copies of the network whose weights are averaged in one task.
AVERAGED_TOGETHER = 32
END = b"\n"  # cannot be a word


def word_code(word: bytes) -> int:
    """A hash of the word whose lowest bits are the class of its ending."""
    return xxhash.xxh3_64_intdigest(word) // ENDINGS * ENDINGS + xxhash.xxh3_64_intdigest(word[-3:]) % ENDINGS


def coded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word codes in order, all texts' words as places among them, and the texts' lengths."""
    split = [[*(text or "").encode().lower().split(), END] for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    known = Numbers()
    places = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64, lengths.sum())
    codes, back = np.unique(np.fromiter(map(word_code, known), np.uint64, len(known)), return_inverse=True)
    return codes, back[places], lengths


def ranges(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's hash range starts and ends in sorted codes."""
    edges = [(i << 64) // buckets for i in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(codes, np.array(edges, np.uint64)), [len(codes)]]).astype(np.int64)


def block_words(blocks: DataFrame, buckets: int) -> DataFrame:
    """Per block and bucket: the distinct words' codes and their counts in training documents."""
    def run(table: pa.Table) -> pa.Table:
        codes, places, lengths = coded(table.column("text").to_pylist())
        train = np.repeat(~table.column("held_out").to_numpy(zero_copy_only=False).astype(bool), lengths)
        counts = np.bincount(places[train], minlength=len(codes)).astype(np.uint32)
        cuts = ranges(codes, buckets)
        return pa.table({
            "block": pa.array([table.column("block")[0].as_py()] * buckets, pa.int32()),
            "bucket": pa.array(range(buckets), pa.int32()),
            "codes": pa.array([codes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return blocks.groupBy("block").applyInArrow(run, "block int, bucket int, codes binary, counts binary")


def summed(words: DataFrame) -> DataFrame:
    """The same rows with corpus counts, and one row per bucket (block -1) that sums it up: its most
    frequent words, then words and distinct words per ending class."""
    def run(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(x, np.uint64) for x in table.column("codes").to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
        every, back = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.bincount(back, counts, len(every)).astype(np.int64)
        ends = np.cumsum([len(x) for x in codes])
        replies = [total[back[e - len(x):e]].astype(np.uint64).tobytes() for x, e in zip(codes, ends)]
        top, ending = np.argsort(-total, kind="stable")[:FREQUENT_WORDS], (every % np.uint64(ENDINGS)).astype(np.int64)
        summary = np.concatenate([np.bincount(ending, total, ENDINGS), np.bincount(ending, total > 0, ENDINGS)])
        return pa.table({
            "block": pa.array([*table.column("block").to_pylist(), -1], pa.int32()),
            "bucket": pa.array([table.column("bucket")[0].as_py()] * (len(codes) + 1), pa.int32()),
            "codes": pa.array([b""] * len(codes) + [every[top].tobytes()], pa.binary()),
            "counts": pa.array([*replies, np.concatenate([total[top], summary.astype(np.int64)]).tobytes()], pa.binary())})

    return words.groupBy("bucket").applyInArrow(run, "block int, bucket int, codes binary, counts binary")


class CorpusModel:
    """Corpus totals, the frequent words and the trained network."""

    def __init__(self, summaries: list):
        codes, counts, endings = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], np.zeros(2 * ENDINGS, np.int64)
        for row in summaries:
            numbers = np.frombuffer(row["counts"], np.int64)
            codes.append(np.frombuffer(row["codes"], np.uint64))
            counts.append(numbers[:-2 * ENDINGS])
            endings += numbers[-2 * ENDINGS:]
        codes, counts = np.concatenate(codes), np.concatenate(counts)
        self.tokens, self.words = int(endings[:ENDINGS].sum()), int(endings[ENDINGS:].sum())
        order = np.lexsort((codes, -counts))[:FREQUENT_WORDS]
        order = order[counts[order] > 0]
        by_class = np.zeros(FREQUENT_WORDS, np.int64)
        by_class[:len(order)] = counts[order]
        self.frequent = codes[order]
        ending = (self.frequent % np.uint64(ENDINGS)).astype(np.int64)
        # What is left to the ending classes once the frequent words have places of their own.
        self.rest = endings[:ENDINGS] - np.bincount(ending, counts[order], ENDINGS)
        self.rest_words = endings[ENDINGS:] - np.bincount(ending, minlength=ENDINGS)
        self.network = Network.new(by_class, self.rest)

    def inputs(self, codes: np.ndarray) -> np.ndarray:
        """The network's number for each code: a frequent word's place, or an ending's."""
        out = FREQUENT_WORDS + (codes % np.uint64(ENDINGS)).astype(np.int64)
        if len(self.frequent):
            order = np.argsort(self.frequent)
            at = np.minimum(np.searchsorted(self.frequent[order], codes), len(order) - 1)
            found = self.frequent[order][at] == codes
            out[found] = order[at[found]]
        return out

    def read(self, codes: np.ndarray, counts: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
        """Per text: tokens, known tokens, the unigram model's log10 probability, the summed natural log of rare words'
        shares of their classes, and the network's inputs."""
        text = np.repeat(np.arange(len(lengths)), lengths)
        total = lambda values: np.bincount(text, values[places], len(lengths))
        inputs, ending = self.inputs(codes), (codes % np.uint64(ENDINGS)).astype(np.int64)
        share = np.log((counts + 0.1) / (self.rest[ending] + 0.1 * (self.rest_words[ending] + 1)))
        share[inputs < FREQUENT_WORDS] = 0
        words = inputs.astype(np.uint16)[places]
        ends = np.cumsum([0, *lengths]) * words.itemsize
        return {"n_tokens": pa.array(lengths), "n_known": pa.array(total(counts > 0).astype(np.int64)),
                "base_score": pa.array(total(np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.words + 1))))),
                "shares": pa.array(total(share)),
                "words": pa.Array.from_buffers(pa.large_binary(), len(lengths), [
                    None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words)]).cast(pa.binary())}


def stored_inputs(texts: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The column ``words`` of all rows, one text after another."""
    return np.frombuffer(b"".join(texts.column("words").to_pylist()), np.uint16).astype(np.int64)


def learned_weights(texts: DataFrame, n: int, model: CorpusModel, number: int) -> dict[str, np.ndarray]:
    """The network's weights after round ``number`` over ``n`` blocks, averaged by words read."""
    shapes = {name: value.shape for name, value in model.network.weights.items()}
    rates = [0.01 * (1 - 0.9 * k / ROUNDS) for k in (number, number + 1)]
    schema = "block int, words long, weights binary"

    def packed(block: int, words: int, weights: np.ndarray) -> pa.Table:
        return pa.table({"block": pa.array([block], pa.int32()), "words": pa.array([words], pa.int64()),
                         "weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    def learn(table: pa.Table) -> pa.Table:
        words = stored_inputs(table.sort_by("key"))
        network = Network(model.network.frequent, {k: v.copy() for k, v in model.network.weights.items()})
        network.train(words, rate=rates[0], last_rate=rates[1], least_updates=UPDATES_PER_ROUND)
        return packed(table.column("block")[0].as_py(), len(words), np.concatenate([network.weights[k].ravel() for k in shapes]))

    def average(table: pa.Table) -> pa.Table:
        words = table.column("words").to_numpy()
        weights = sum(n * np.frombuffer(w.as_py(), np.float32).astype(float) for n, w in zip(words, table.column("weights")))
        return packed(table.column("block")[0].as_py(), int(words.sum()), weights / words.sum())

    part = texts.where(~F.col("held_out") & (F.pmod(F.xxhash64("key", F.lit("round")), F.lit(ROUNDS)) == number))
    # Inputs take few bytes, but much work: without a number of partitions a task would get many blocks.
    copies = part.select("block", "key", "words").repartition(n, "block").groupBy("block").applyInArrow(learn, schema)
    while n > 1:
        n = -(-n // AVERAGED_TOGETHER)
        copies = copies.withColumn("block", F.pmod("block", F.lit(n)).cast("int")).groupBy("block").applyInArrow(average, schema)
    found = copies.collect()
    if not found:
        return model.network.weights
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
    flat = np.split(np.frombuffer(found[0]["weights"], np.float32), ends[:-1])
    return {name: values.reshape(shape) for (name, shape), values in zip(shapes.items(), flat)}


def score_documents(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's log10 probability, learned from the documents that ``held_out`` is false for.

    Columns: ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed unigram counts) and ``score`` (the network). The session needs a checkpoint folder.
    """
    kind = docs.schema[key].dataType.simpleString()
    n = max(1, -(-docs.count() // BLOCK_DOCUMENTS))
    blocks = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                         F.col(held_out).cast("boolean").alias("held_out"),
                         F.pmod(F.xxhash64(key), F.lit(n)).cast("int").alias("block"))
    counts = summed(block_words(blocks, n)).checkpoint()
    model = CorpusModel(counts.where("block = -1").select("codes", "counts").collect())

    def read(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({})
        codes, places, lengths = coded(table.column("text").to_pylist())
        found = [np.frombuffer(x, np.uint64) for x in replies.sort_by("bucket").column("counts").to_pylist()]
        new = model.read(codes, np.concatenate(found).astype(np.int64), places, lengths)
        return pa.table({name: table.column(name) for name in ("block", "key", "held_out")} | new)

    replies = counts.where("block >= 0").select("block", "bucket", "counts")
    texts = (blocks.groupBy("block").cogroup(replies.groupBy("block"))
             .applyInArrow(read, f"block int, key {kind}, held_out boolean, n_tokens long, n_known long, base_score double, "
                                 "shares double, words binary").checkpoint())
    for number in range(ROUNDS):
        model.network.weights = learned_weights(texts, n, model, number)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = int(model.inputs(np.array([word_code(END)], np.uint64))[0])
        for batch in by_size(batches, "words"):
            natural = model.network.score(stored_inputs(batch), batch.column("n_tokens").to_numpy(), first)
            kept = {name: batch.column(name) for name in ("key", "held_out", "n_tokens", "n_known")}
            yield pa.RecordBatch.from_pydict(kept | {
                "train_tokens": np.full(len(natural), model.tokens), "base_score": batch.column("base_score"),
                "score": (natural + batch.column("shares").to_numpy()) / np.log(10)})

    return texts.drop("block").mapInArrow(
        score, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double").withColumnRenamed("key", key)
