"""The operators over the whole tables of a folder, with production parameters.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``labels`` and ``benchmark`` as Parquet tables, and reduces what its operator
finds to comparable columns: counts, digests and listed spans.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.llm.bpe import Vocabulary
from dockside.llm.jaccard_join import jaccard_components
from dockside.llm.lattice_dedup import vector_components
from dockside.llm.license_scan import with_licenses
from dockside.llm.ngram_model import text_scores
from dockside.llm.packing import packed
from dockside.llm.part_codes import codebooks, with_codes
from dockside.llm.personal_data import KINDS, with_personal_data
from dockside.llm.piece_bpe import PieceModel, piece_ids, text_of_pieces
from dockside.llm.quality_votes import fitted, quality_score
from dockside.llm.secret_scan import with_secrets
from dockside.llm.spans import count_of, listed, of_kinds
from dockside.llm.term_scan import best_documents
from dockside.llm.vector_search import nearest_neighbours
from dockside.session import run_folder

# A document counts as good from this score on.
GOOD = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_vocabulary() -> str:
    """The vocabulary file of the word-end tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model() -> str:
    """The SentencePiece model file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _in_fold(parts: int, fold: int) -> Column:
    """Rows whose document id falls into one of equal parts, kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document."""
    kinds = ["assign", "access", "hex"]
    s = F.col("secrets")
    return with_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[count_of(s, k).alias(f"n_{k}") for k in kinds],
        F.sha2(listed(of_kinds(s, kinds)), 256).alias("base_sha256"), listed(s).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    s = F.col("personal_data")
    return with_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[count_of(s, k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(of_kinds(s, list(KINDS))), 256).alias("base_sha256"), listed(s).alias("spans"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded to token ids and decoded again."""
    vocabulary = Vocabulary(spark, word_vocabulary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.bpe()
        # Each id's digits and a space, so that joining bytes spells the list of ids.
        digits = [b"%d " % i for i in range(len(bpe.tokens))]
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            n, ids, texts = [], [], []
            for encoded, ends in bpe.encode(batch.column(1).to_pylist()):
                for a, b in zip(ends[:-1], ends[1:]):
                    own = encoded[a:b]
                    n.append(len(own))
                    ids.append(digest(b"".join(map(digits.__getitem__, own.tolist()))[:-1]))
                    texts.append(digest(bpe.decode(own).encode()))
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a model of the documents outside the held-out part."""
    return text_scores(_table(spark, tables_dir, "documents"), ~_in_fold(7, 2))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_components(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality by the votes of labelled documents outside the held-out part."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    votes = fitted(docs, _table(spark, tables_dir, "labels").filter(~_in_fold(4, 2)))
    return docs.select("doc_id", _in_fold(4, 2).alias("held_out"), quality_score(docs, votes).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in each document."""
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.transform("phrases", lambda p: p["label"])
    starts = F.transform("phrases", lambda p: p["word"])
    return with_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), names(base).alias("base_labels"),
        names(F.concat(base, F.transform("licenses", lambda s: s["kind"]))).alias("labels"), F.col("license_score").alias("score"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens."""
    return packed(_table(spark, tables_dir, "documents"), word_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of nearly the same direction."""
    return vector_components(_table(spark, tables_dir, "embeddings"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    return best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as a code of 16 bytes, with its error and the error of all vectors of its label."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    books = codebooks(vectors)
    # Both the rows and the sums by label need the codes, so they are written once.
    folder = run_folder(spark, "embedding-codes")
    with_codes(vectors, books).drop("embedding").write.parquet(folder)
    codes = spark.read.parquet(folder)
    of_label = codes.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded to SentencePiece ids and decoded again."""
    model = PieceModel(spark, piece_model())
    ids = _table(spark, tables_dir, "documents").select("doc_id", piece_ids("text", model).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(text_of_pieces("ids", model), 256).alias("decoded_sha256"))
