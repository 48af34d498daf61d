"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.inputs import WORD_TOKENIZER_FILE, read_table, get_tokenizer_path
from wardstat.llm.jaccard_join import group_near_duplicates
from wardstat.llm.packing import pack_documents
from wardstat.llm.suffix_dedup import remove_repeated_bytes
from wardstat.llm.text_quality import evaluate_quality
from wardstat.llm.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    Duplicate rows are either all kept or all dropped.
    """
    return (
        evaluate_quality(_select_with_document_struct(docs, "lang"))
        .filter("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document, the one with the lowest id, per cluster of near-duplicates or duplicate rows.

    Null texts and texts without words never match another document and are always kept.
    """
    return (
        group_near_duplicates(_select_with_document_struct(docs))
        .filter("kept")
        .select("document.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document and recompute ``n_chars``.

    Documents left without words by the removal are dropped. Those with nothing to remove, including null
    texts, are unchanged. Duplicate rows share an id, so neither is earlier and both are trimmed identically.
    """
    deduped_df = remove_repeated_bytes(_select_with_document_struct(docs))
    is_unchanged = F.col("n_removed") == 0
    trimmed_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        trimmed_doc = trimmed_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = deduped_df.filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
    document = F.when(is_unchanged, F.col("document")).otherwise(trimmed_doc)
    return retained_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk with its tokens and position.

    A null text becomes a single end token. Duplicate rows are packed separately.
    """
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER_FILE))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet in shared cluster storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.step(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))


def _select_with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the operator's inputs plus the full row, nested as ``document`` so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", *columns, F.struct("*").alias("document"))
