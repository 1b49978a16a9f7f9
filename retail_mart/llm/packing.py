"""Token sequences for training, packed by best fit without conflicts.

Texts are encoded, cut to the sequence length and put, longest first, into the fullest
sequence that still takes them. A sequence never holds two texts of one source
or of one group of duplicates, so no batch repeats itself.

Open sequences are ordered by the room left in them. Each carries a bitmap of its sources and
duplicate groups; where the tightest room has only conflicting sequences, the search
goes on to the next larger room until it finds a compatible one.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.pieces import CHUNK, MARK, TABLE_WORDS, WordTable
from retail_mart.llm.tasks import read_documents, text_slices
from retail_mart.session import ship_package

SEQUENCE_TOKENS = 2048
# Texts that are packed together: as many rows, or as many bytes.
PART_ROWS = 20_000
PART_BYTES = 24 << 20
SMALL = bytes(range(256)).lower()  # A-Z in lower case
ENCODED_BYTES = 2 << 20  # of text encoded at once; workers keep the memory that this takes for later stages
PACKED = ["doc_id", "piece", "start", "n_tokens", "sequence_id", "offset", "source", "cluster"]


class OpenSequences:
    """Sequences by room left, and within a room by the bitmap of what they hold."""

    def __init__(self, length: int):
        self.rooms: list[dict[int, list[int]]] = [{} for _ in range(length + 1)]
        self.total = np.zeros(length + 1, np.int64)
        self.taken: dict[int, np.ndarray] = {}  # source or group -> sequences holding it, by room
        self.done = 0  # groups without further texts, which can't conflict any more

    def _count(self, room: int, marks: int, by: int) -> None:
        self.total[room] += by
        marks &= ~self.done
        while marks:
            low = marks & -marks
            counts = self.taken.get(low)
            if counts is None:
                counts = self.taken[low] = np.zeros_like(self.total)
            counts[room] += by
            marks ^= low

    def put(self, sequence: int, room: int, marks: int) -> None:
        self.rooms[room].setdefault(marks, []).append(sequence)
        self._count(room, marks, 1)

    def take(self, size: int, source: int, group: int = 0) -> tuple[int, int, int] | None:
        """The fullest sequence with room for ``size`` and without ``source`` and ``group``."""
        held = [self.taken[x][size:] for x in (source, group) if x in self.taken]
        free = self.total[size:] - (np.maximum(*held) if len(held) > 1 else held[0] if held else 0)
        for room in size + np.flatnonzero(free > 0):
            marks = next((m for m in self.rooms[room] if not m & (source | group)), None)
            if marks is None:
                continue  # each sequence with this room has one of the two
            sequence = self.rooms[room][marks].pop()
            if not self.rooms[room][marks]:
                del self.rooms[room][marks]
            self._count(room, marks, -1)
            return sequence, int(room), marks
        return None

    def close(self, group: int) -> None:
        self.done |= group
        self.taken.pop(group, None)


def pack(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Best fit over the pieces of one part; adds ``sequence`` and ``offset``."""
    frame = frame.sort_values(["n_tokens", "cluster", "doc_id", "piece"], ascending=[False, True, True, True], ignore_index=True)
    bits = {s: 1 << i for i, s in enumerate(frame["source"].drop_duplicates())}
    left = frame["cluster"].value_counts()
    left = left[left > 1].to_dict()  # a piece that is alone in its group conflicts with none
    bits |= {c: 1 << i for i, c in enumerate(left, len(bits))}
    open_, made = OpenSequences(length), 0
    sequence, offset = np.empty(len(frame), np.int64), np.empty(len(frame), np.int64)
    for i, (size, source, cluster) in enumerate(zip(frame["n_tokens"].tolist(), frame["source"].tolist(), frame["cluster"].tolist())):
        group = bits[cluster] if cluster in left else 0
        found = open_.take(size, bits[source], group)
        if found is None:
            found, made = (made, length, 0), made + 1
        sequence[i], offset[i] = found[0], length - found[1]
        if found[1] > size:
            open_.put(found[0], found[1] - size, found[2] | bits[source] | group)
        if group:
            left[cluster] -= 1
            if not left[cluster]:
                open_.close(group)
    return frame.assign(sequence=sequence, offset=offset)


class Encoder(WordTable):
    """Ids of texts as packed integers, closed by the model's end token."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self.kind = "H" if self.model.get_piece_size() <= 1 << 16 else "i"  # two bytes an id where they do
        self.end = array(self.kind, [self.model.eos_id()]).tobytes()
        self.packed: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        split = [CHUNK.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self.packed) > TABLE_WORDS:
            self.packed = {}
        packed, kind = self.packed, self.kind
        new = [w for w in set().union(*split) if w not in packed]
        mark = [self.model.piece_to_id(MARK)]  # of a lone marker, for which the library returns nothing
        packed.update((w, array(kind, own or mark).tobytes()) for w, own in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)))
        return [b"".join([*map(packed.__getitem__, words), self.end]) for words in split]


def pack_documents(docs: DataFrame, model_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts with a SentencePiece model and pack them into
    sequences of up to ``length`` tokens.

    Returns per piece ``doc_id``, ``piece``, ``start`` (its first token in the
    document), ``n_tokens``, ``sequence_id``, ``offset`` (its place there),
    ``source``, ``cluster`` and ``ids``. The pieces of a sequence in the order of their
    offsets are the sequence; those of a document by ``start`` are its tokens and the
    end token. Longer documents are cut into pieces.

    Texts equal but for case and spacing form a duplicate group (``cluster``). Null and
    empty texts are just an end token. Null sources count as one source. Repeated rows are
    packed each, never together; of equally full sequences any may be taken. Other columns are
    ignored, and an empty table gives no rows. Documents are dealt row by row into parts of bounded size that are
    packed on their own, at the cost of one part-filled end each.
    """
    import xxhash

    with open(model_path, "rb") as f:
        model = f.read()
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = 1 + rows // PART_ROWS + (size or 0) // PART_BYTES
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kind = Encoder(model).kind

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, turn = Encoder(model), TaskContext.get().partitionId()
        width = array(kind).itemsize
        for batch in text_slices(batches, limit=ENCODED_BYTES):
            out: list[tuple] = []
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for k, (text, ids) in enumerate(zip(texts, encoder.ids([t.decode("utf-8", "replace") for t in texts]))):
                cluster = xxhash.xxh64_intdigest(text.translate(SMALL, b" \t\n\r\v\f")) - (1 << 63)
                for piece, start in enumerate(range(0, len(ids), width * length)):
                    own = ids[start:start + width * length]
                    turn += 1
                    out.append((turn % parts, k, piece, start // width, len(own) // width, cluster, own))
            part, row, piece, start, n, cluster, ids = zip(*out) if out else [()] * 7
            row = pa.array(row, pa.int64())
            columns = {"part": pa.array(part, pa.int64()), "doc_id": batch["doc_id"].take(row), "source": batch["source"].take(row), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "n_tokens": pa.array(n, pa.int64()), "cluster": pa.array(cluster, pa.int64()), "ids": pa.array(ids, pa.binary())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    def fill(rows: pa.Table) -> pa.Table:
        frame = rows.drop_columns("ids").to_pandas()
        frame = pack(frame.assign(row=np.arange(len(frame))), length)
        ids = pa.concat_arrays(rows["ids"].chunks).take(pa.array(frame["row"]))
        flat = np.frombuffer(b"".join(ids.to_pylist()), kind).astype(np.int32)
        ends = np.cumsum(frame["n_tokens"].to_numpy())
        # Sequence numbers of a part stay below two to the power of 32.
        frame["sequence_id"] = frame["part"] * (1 << 32) + frame["sequence"]
        out = {c: rows["doc_id"].take(pa.array(frame["row"])) if c == "doc_id" else pa.array(frame[c]) for c in PACKED}
        return pa.table(out | {"ids": pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), flat)})

    pieces = docs.mapInArrow(encode, f"part long, doc_id {id_type}, source string, piece int, start long, n_tokens long, cluster long, ids binary")
    return pieces.groupBy("part").applyInArrow(
        fill, f"doc_id {id_type}, piece int, start long, n_tokens long, sequence_id long, offset long, source string, cluster long, ids array<int>")


def tokenizer_path() -> str:
    """The tokenizer model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences from all documents."""
    return pack_documents(read_documents(spark, folder), tokenizer_path())
