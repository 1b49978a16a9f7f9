"""SentencePiece encoding and decoding through a table of distinct words.

In a BPE model whose pieces hold the space marker only at their start (or
consist of markers alone), no merge reaches across the marker that begins a
word. A text's ids are then the ids of its marked words one after another, so
each distinct marked word is segmented once and its ids are put wherever the
word stands. Words repeat far more often than texts, which leaves the library
a small part of the text to segment.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from retail_mart.llm.tasks import map_texts, read_documents

MARK = "▁"
# A run of spaces and the word after it. The text gets a space in front, as the model puts one there.
CHUNK = re.compile(" +[^ ]*")
# Distinct words a task remembers before it starts a new table.
TABLE_WORDS = 500_000


class WordTable:
    """Ids and decoded text of the distinct marked words met so far.

    Raises ValueError for a model whose pieces cross word boundaries or whose
    normalizer changes text, because joining words would then differ from
    encoding the text.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if MARK in piece[1:] and piece.strip(MARK):
                raise ValueError(f"piece {piece!r} crosses a word boundary")
        sample = "  ﬁ ①\ta  "
        if self.model.decode(self.model.encode(sample)) != sample:
            raise ValueError("the model's normalizer changes text")
        self.table: dict[str, str] = {}
        # Words that decode to something else than themselves.
        self.changed: dict[str, str] = {}

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        """Per text, its ids joined by commas and the text they decode to."""
        split = [CHUNK.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self.table) > TABLE_WORDS:
            self.table, self.changed = {}, {}
        table, changed = self.table, self.changed
        new = list(set().union(*split) - table.keys())
        # A lone marker has no text behind it, so the library would return no ids.
        ids = [own or [self.model.piece_to_id(MARK)] for own in self.model.encode([w[1:] for w in new], num_threads=1)]
        table.update(zip(new, [",".join(map(str, own)) for own in ids]))
        changed.update((w, d) for w, d in zip(new, self.model.decode(ids, num_threads=1)) if d != w[1:])
        return [(",".join([table[w] for w in words]), " ".join([changed.get(w, w[1:]) for w in words]) if changed
                 else "".join(words)[1:]) for words in split]


def encode_and_decode(docs: DataFrame, model_path: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns per document ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256``; with ``keep_ids``
    also ``ids`` (the joined ids) and ``decoded``. A null or empty text has no
    tokens. Other columns are ignored; repeated rows each give a row.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    state: list[WordTable] = []

    def measure(texts: list[bytes]) -> dict[str, list]:
        if not state:
            state.append(WordTable(model))
        rows = state[0].encode([t.decode("utf-8", "replace") for t in texts])
        ids, decoded = map(list, zip(*rows))
        out = {
            "n_tokens": [x.count(",") + 1 if x else 0 for x in ids],
            "ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded],
        }
        return out | ({"ids": ids, "decoded": decoded} if keep_ids else {})

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, measure, schema + ", ids string, decoded string" * keep_ids)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return encode_and_decode(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
