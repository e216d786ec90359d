"""Two tokenizers on the same texts: which of their tokens overlap, where both end, and how often tokens meet in a corpus.

A text read by tokenizer A and by tokenizer B gives two rows of tokens over the
same bytes.  A *link* is a pair of one A and one B token whose byte ranges
overlap.  A *cut* is a place where tokens of both end; cuts split a text into
groups of tokens that cover the same bytes.  Links carry what is known about
A's tokens (embeddings, losses, labels) over to B's.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.store import stored, table
from riskframe.llm.vocabulary import byte_level_tokens, encoder

#: Characters merged at a time; bounds the arrays of a task whatever the number of rows in a batch.
BATCH_CHARS = 1_000_000
#: A's tokens after which a long text goes on in another lane, and how many of them are tried for a cut.
LANE_TOKENS, LANE_TRIES = 1024, 64
ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.list_(pa.int64())),
])
ALIGNED_DDL = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links array<bigint>"


def _labels(tokens: int, ends: str) -> np.ndarray:
    """Decimal ids followed by each of two separators: those of ids inside a group, then those that end one."""
    return np.array([f"{i}{end}".encode() for end in ends for i in range(tokens)])


class Pair:
    """Both tokenizers: how they encode a text, and each id's bytes, their number and its labels."""

    def __init__(self, vocabulary: str, pieces: bytes):
        import sentencepiece

        known = byte_level_tokens(json.loads(vocabulary))
        self.tokens_a = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            self.tokens_a[i] = token
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [model.id_to_piece(i) for i in range(len(model))]
        self.tokens_b = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.encode_a, self.encode_b = encoder(vocabulary), model.encode
        self.bytes_a, self.bytes_b = (np.array([*map(len, t)]) for t in (self.tokens_a, self.tokens_b))
        self.labels_a, self.labels_b = _labels(len(self.tokens_a), ",|"), _labels(len(self.tokens_b), ",;")

    def read(self, text: str | None) -> tuple[array, array]:
        """Ids of a text by A and by B; none at all if it is empty or the bytes of either are not those of a space and the text."""
        if text:
            spelt = b" " + text.encode()
            a, b = self.encode_a(" " + text), self.encode_b(text)
            if b"".join([self.tokens_a[i] for i in a]) == spelt == b"".join([self.tokens_b[i] for i in b]):
                return array("i", a), array("i", b)
        return array("i"), array("i")


@lru_cache(maxsize=1)
def pair_of(vocabulary: str, pieces: bytes) -> Pair:
    """The pair, read once in each Python process."""
    return Pair(vocabulary, pieces)


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indexes of A's tokens at which merging starts: each document's first, and cuts inside long documents."""
    tries = np.arange(0, len(ends_a) - LANE_TRIES, LANE_TOKENS)[:, None] + np.arange(LANE_TRIES)
    common = ends_b[np.searchsorted(ends_b, ends_a[tries])] == ends_a[tries]
    inside = tries[np.arange(len(tries)), common.argmax(axis=1)][common.any(axis=1)] + 1
    return np.union1d(starts, inside)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge both rows of tokens in all lanes at once.

    ``ends_a`` and ``ends_b``: where tokens end, over all documents together;
    ``starts``: the first A token of each lane, at a place where B's tokens
    end too.  Every step links each lane's two current tokens, moves on past
    the one that ends first, or past both at a cut, and drops finished lanes.

    Returns the links in order, as indexes of A and of B, and for each token of
    A and of B whether it ends at a cut.
    """
    begins = np.concatenate([[0], ends_a])[starts]
    a, b = starts, np.searchsorted(ends_b, begins, side="right")
    # A lane has at most as many links as tokens, so each lane writes to a place of its own.
    state = np.stack([a, b, a + b, np.append(starts[1:], len(ends_a))])
    link_a = np.full(len(ends_a) + len(ends_b), -1, np.int64)
    link_b = link_a.copy()
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    while state.shape[1]:
        a, b, place, stop = state
        link_a[place], link_b[place] = a, b
        ahead = ends_a[a] - ends_b[b]
        cut = ahead == 0
        cut_a[a[cut]] = cut_b[b[cut]] = True
        state[0] += ahead <= 0
        state[1] += ahead >= 0
        state[2] += 1
        going = state[0] < stop
        if not going.all():
            state = state[:, going]
    made = link_a >= 0
    return link_a[made], link_b[made], cut_a, cut_b


def _in_groups(ids: np.ndarray, cut: np.ndarray, others: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each token when A's and B's alternate by group, and its label. ``others``: the other side's tokens before, by group."""
    group = np.cumsum(cut) - cut
    return np.arange(len(ids)) + others[group], labels[ids + cut * (len(labels) // 2)]


def align_texts(rows: list[int], doc_ids: list, texts: list[str | None], pair: Pair) -> pa.RecordBatch:
    """One row per text with its counts, the digest of its groups and its links as ``A id * 2**32 + B id``."""
    read = [*map(pair.read, texts)]
    ids_a, ids_b = (np.frombuffer(b"".join([r[side] for r in read]), np.int32).astype(np.int64) for side in (0, 1))
    to_a, to_b = (np.concatenate([[0], np.cumsum([len(r[side]) for r in read])]) for side in (0, 1))
    ends_a, ends_b = np.cumsum(pair.bytes_a[ids_a]), np.cumsum(pair.bytes_b[ids_b])
    starts = np.unique(to_a[:-1][np.diff(to_a) > 0])
    link_a, link_b, cut_a, cut_b = merge(ends_a, ends_b, lanes(ends_a, ends_b, starts) if len(starts) else starts)
    to_link = np.searchsorted(link_a, to_a)
    groups_before = np.concatenate([[0], np.cumsum(cut_a)])[to_a]
    # In the order A's tokens of a group, then B's: a group's last A token ends with "|", its last B token with ";".
    at_a, labels_a = _in_groups(ids_a, cut_a, np.concatenate([[0], np.flatnonzero(cut_b) + 1]), pair.labels_a)
    at_b, labels_b = _in_groups(ids_b, cut_b, np.flatnonzero(cut_a) + 1, pair.labels_b)
    order = np.empty(len(ids_a) + len(ids_b), max(labels_a.dtype, labels_b.dtype))
    order[at_a], order[at_b] = labels_a, labels_b
    to = to_a + to_b
    digests = [hashlib.sha256(order[i:j].tobytes().translate(None, b"\0")[:-1]).hexdigest() if j > i else "" for i, j in zip(to[:-1].tolist(), to[1:].tolist())]
    links = pa.ListArray.from_arrays(pa.array(to_link, pa.int32()), pa.array(ids_a[link_a] << 32 | ids_b[link_b]))
    counts = [np.diff(x) for x in (to_a, to_b, groups_before, to_link)]
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(doc_ids, pa.int64()), *map(pa.array, counts), pa.array(digests, pa.string()), links], schema=ALIGNED)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Each document's tokens by both tokenizers, linked (see ``align_texts``); ``row`` numbers the rows.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no
    tokens.  Both files are read here and sent to the executors.
    """
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pair_of(*files.value)
        for batch in batches:
            rows, doc_ids, texts = (column.to_pylist() for column in batch.columns)
            first = size = 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size >= BATCH_CHARS or i + 1 == len(texts):
                    yield align_texts(rows[first:i + 1], doc_ids[first:i + 1], texts[first:i + 1], pair)
                    first, size = i + 1, 0

    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).mapInArrow(run, ALIGNED_DDL)


def link_counts(links: DataFrame, most_frequent: int) -> tuple[DataFrame, DataFrame]:
    """How often each pair of ids is linked, and whether no other A id is linked with its B id more often.

    Two tables of ``pair, count, best``: the pairs with at least one in
    ``most_frequent`` of all links, of which there can be no more than
    ``most_frequent``, and the others.
    """
    pairs = stored(links.groupBy("pair").count(), "pairs").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    total = pairs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    highest = F.broadcast(pairs.groupBy("b").agg(F.max("count").alias("highest")))  # one row for each id of B's vocabulary
    pairs = pairs.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best"))
    frequent = F.col("count") * most_frequent >= total
    return pairs.where(frequent), pairs.where(~frequent)


def align_documents(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, most_frequent: int = 200_000) -> DataFrame:
    """Per document: tokens, groups and links of two tokenizers, and how common its links are in all documents.

    ``count_sum`` adds up, over the document's links, how many links of the
    corpus hold the same two ids; ``n_best`` counts the links whose pair of ids
    is the most frequent one of its B id, ties included.

    Frequent pairs are broadcast, so no common pair gathers in one task; the
    rare ones, each a bounded share of all links, are joined by a shuffle.
    Rows that repeat a ``doc_id`` or have none are rows of their own.  The
    files default to those in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = stored(align(docs, byte_file or f"{folder}/byte_bpe_50k.json", piece_file or f"{folder}/piece_bpe_32k.model"), "aligned")
    links = aligned.select("row", F.explode("links").alias("pair"))
    frequent, rare = link_counts(links, most_frequent)
    near = links.join(F.broadcast(frequent), "pair")
    far = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rare, "pair")
    sums = near.unionByName(far).groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def align_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents read by a byte-level and a piece tokenizer, aligned."""
    return align_documents(table(spark, folder, "documents"))
