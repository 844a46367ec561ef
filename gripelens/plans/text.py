"""Text cleaning and normalisation for survey comments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gripelens.functions import text
from gripelens.functions.reasons import IS_STOCK_PHRASE
from gripelens.functions.stemming import stem
from gripelens.operators.responses import select_routed_responses, with_normal_text
from gripelens.operators.transliteration import transliterate
from gripelens.plans.inputs import load_normalised_complaints
from gripelens.routes import PORTUGUESE, SPANISH
from gripelens.sources.warehouse import Warehouse


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase comments and remove accents, punctuation, digits and stop words."""
    warehouse = Warehouse(spark, data_dir)
    clean_text = text.clean(F.col("comments"), F.col("route"), warehouse.stop_words())
    return _load_comments(warehouse).select(
        "survey_id", "route", clean_text.alias("clean_text")
    )


def normalise_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise comments for model input by cleaning all text and stemming Spanish text."""
    warehouse = Warehouse(spark, data_dir)
    normalised_df = with_normal_text(_load_comments(warehouse), warehouse.stop_words())
    return normalised_df.select("survey_id", "route", "normal_text")


def normalise_comments_pt_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise Portuguese comments with language-specific rules, including stemming."""
    warehouse = Warehouse(spark, data_dir)
    stop_words = warehouse.stop_words().get(PORTUGUESE.name, ())
    normal_text = text.normalise_portuguese(F.col("comments"), stop_words).alias(
        "normal_text"
    )
    return _load_comments(warehouse, PORTUGUESE.name).select(
        "survey_id", "route", normal_text
    )


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate comments to ASCII so cleaning keeps non-Latin text and currency symbols."""
    responses_df = Warehouse(spark, data_dir).read_spread("survey_responses")
    ascii_df = transliterate(
        responses_df.filter("comments IS NOT NULL"), "comments", "ascii_text"
    )
    letters = text.keep_letters(
        text.fold_text(F.col("ascii_text")), any_whitespace=True
    )
    clean_text = text.drop_words(letters, ()).alias("clean_text")
    return ascii_df.select("survey_id", "ascii_text", clean_text)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each word in the Spanish comments with its stem, frequency and word forms per stem."""
    warehouse = Warehouse(spark, data_dir)
    clean_text = text.clean(F.col("comments"), SPANISH.name, warehouse.stop_words())
    return (
        _load_comments(warehouse, SPANISH.name)
        .select(
            F.explode(F.regexp_extract_all(clean_text, F.lit("[a-z_]+"), 0)).alias(
                "word"
            )
        )
        .groupBy("word")
        .agg(F.count("*").alias("n_occurrences"))
        .select(
            "word", stem(F.col("word"), SPANISH.name).alias("stem"), "n_occurrences"
        )
        .withColumn("n_forms", F.count("*").over(Window.partitionBy("stem")))
    )


def outlier_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List detractor comments that contain only a stock phrase and so are never published."""
    return (
        load_normalised_complaints(Warehouse(spark, data_dir))
        .filter(IS_STOCK_PHRASE)
        .select("survey_id", "site", "order_id", "comments", "normal_text")
    )


def _load_comments(warehouse: Warehouse, *routes: str) -> DataFrame:
    comments_df = warehouse.read_spread("survey_responses").filter(
        "comments IS NOT NULL"
    )
    return select_routed_responses(comments_df, warehouse.site_routes(*routes))
