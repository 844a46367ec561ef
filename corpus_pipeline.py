"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, including extra columns of any name. Every
stage accepts an empty table. See the individual operators for how null ids, ties and duplicate rows
are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.llm import packing, queries
from gripelens.llm.documents import nest_columns, read_table, unnest_columns
from gripelens.llm.language_id import train_language_model
from gripelens.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from gripelens.llm.randomness import labelled_samples, train_randomness_model
from gripelens.llm.secret_scan import find_secrets, redact
from gripelens.llm.simhash import drop_near_duplicates
from gripelens.session import build_session
from gripelens.sources.scratch import new_scratch_folder

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or scores below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the rows with a ``lang`` label. If no rows are labelled, every document
    that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by 3+ documents from all but the last one. No rows are dropped."""
    nested = nest_columns(docs, "doc_id", "text")
    deduped = apply_bitmaps(
        nested, build_keep_bitmaps(nested, min_chars=20, min_docs=3, keep="largest")
    )
    return _refresh_char_count(unnest_columns(deduped, docs.columns))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and other text is unchanged."""
    model = train_randomness_model(labelled_samples(docs))
    return _refresh_char_count(
        docs.withColumn("text", redact("text", find_secrets("text", model)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    tokenizer = queries.tokenizer_path(queries.TOKENIZER_FILE)
    chunks = packing.tokenize_and_split(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    return packing.pack(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("simhash_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents.parquet`` in ``sf_dir``, and return the last one's result.

    Each result is written to the shared checkpoint folder and read again, so that a lost executor
    costs at most a part of one stage. It is discarded as soon as the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = new_scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = spark.read.parquet(checkpoint.path)
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    packed = run(build_session(), args.data_dir)
    packing.assemble_sequences(packed).write.parquet(args.output_dir)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
