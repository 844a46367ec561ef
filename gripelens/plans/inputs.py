"""Input loaders shared by several queries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.operators import corpus
from gripelens.operators.classifier import Classifier
from gripelens.operators.responses import filter_detractor_comments, with_normal_text
from gripelens.routes import Route
from gripelens.session import run_concurrently
from gripelens.sources.scratch import pin
from gripelens.sources.warehouse import Warehouse

# Default run time for the named queries.
RUN_TIME = datetime(2024, 1, 6, 6)
RUN_DATE = RUN_TIME.date()


def load_classifier(warehouse: Warehouse) -> Classifier:
    """Build a classifier from the stored models, prefetching the scoring settings concurrently."""
    loaders = (
        lambda: Classifier(warehouse.model()),
        warehouse.site_routes,
        warehouse.stop_words,
    )
    return run_concurrently(warehouse.spark, *loaders)[0]


def load_complaints(warehouse: Warehouse) -> DataFrame:
    """Load the detractor comments for all dates, with their route."""
    return filter_detractor_comments(
        warehouse.read_spread("survey_responses"), warehouse.site_routes()
    )


def load_normalised_complaints(warehouse: Warehouse) -> DataFrame:
    """Load the detractor comments and add the normal_text column."""
    return with_normal_text(load_complaints(warehouse), warehouse.stop_words())


def prepare_examples(warehouse: Warehouse, route: Route) -> DataFrame:
    """Build a route's training set (route, example_id, label, normal_text) without saving it."""
    examples = corpus.select_labelled_examples(
        warehouse.read_spread(route.corpus), route
    )
    return corpus.normalise_examples(examples, route, warehouse.stop_words()).select(
        F.lit(route.name).alias("route"), "example_id", "label", "normal_text"
    )


def prepare_labels(warehouse: Warehouse, route: Route) -> DataFrame:
    """Return only the example_id and label columns of a route's training set."""
    examples = corpus.select_labelled_examples(
        warehouse.read_spread(route.corpus), route
    )
    return corpus.filter_nonempty_examples(
        examples, route, warehouse.stop_words()
    ).drop("comments")


def prepare_split(warehouse: Warehouse, route: Route) -> corpus.TrainTestSplit:
    """Split a route's examples into train and test sets."""
    return corpus.split_dataset(pin(prepare_examples(warehouse, route)))
