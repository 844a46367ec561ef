"""Schema definitions for input tables and tables passed between jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gripelens.errors import SchemaError

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _override_types(schema: StructType, **overrides: DataType) -> StructType:
    return columns(
        **{field.name: overrides.get(field.name, field.dataType) for field in schema}
    )


RESPONSES = columns(
    survey_id=BIGINT,
    site=STRING,
    rol=STRING,
    buyer_id=BIGINT,
    order_id=BIGINT,
    end_date=TIME,
    nota_nps=BIGINT,
    nps=BIGINT,
    detraction_reason_nps=STRING,
    comments=STRING,
    shipping_seller=STRING,
    loaded_at=TIME,
)

# In the published table, nps is the 0-10 score, not the detractor flag used in RESPONSES.
PUBLISHED = columns(
    ord_order_id=BIGINT,
    cus_cust_id=BIGINT,
    nps=BIGINT,
    comment=STRING,
    response_end_dt=DATE,
    detraction_reason_1=STRING,
    detraction_reason_1_prob=DOUBLE,
    detraction_reason_2=STRING,
    detraction_reason_2_prob=DOUBLE,
    sentiment=STRING,
    sentiment_prob=DOUBLE,
    negative_emotion=STRING,
    negative_emotion_prob=DOUBLE,
    aud_from_interface=STRING,
    aud_ins_dttm=TIME,
    aud_upd_dttm=TIME,
    aud_transaction_id=BIGINT,
)

STAGED = _override_types(
    PUBLISHED,
    nps=DOUBLE,
    detraction_reason_1_prob=STRING,
    detraction_reason_2_prob=STRING,
    aud_ins_dttm=STRING,
    aud_upd_dttm=STRING,
)

# Output of an external text model: the predicted label and per-label probabilities.
AFFECT_PREDICTION = columns(output=STRING, probas=MapType(STRING, DOUBLE))

BATCH = columns(
    site=STRING,
    cust_id=BIGINT,
    order_id=BIGINT,
    end_date=DATE,
    nota_nps=BIGINT,
    nps=BIGINT,
    detraction_reason=STRING,
    comments=STRING,
    survey_id=BIGINT,
)
DATASET = columns(
    example_id=BIGINT, comments=STRING, label=STRING, y=INT, normal_text=STRING
)
MODEL_CLASSES = columns(route=STRING, y=BIGINT, label=STRING, intercept=DOUBLE)
MODEL_TERMS = columns(route=STRING, term=STRING, idf=DOUBLE, weights=ArrayType(DOUBLE))

INPUTS = {
    "survey_responses": RESPONSES,
    "reason_predictions": PUBLISHED,
    "staged_scores": STAGED,
    "affect_scores": columns(
        survey_id=BIGINT,
        scored_at=TIME,
        sentiment=AFFECT_PREDICTION,
        emotion=AFFECT_PREDICTION,
    ),
    "labelled_es": columns(
        example_id=BIGINT, comments=STRING, detraction_reason=STRING
    ),
    "labelled_pt": columns(example_id=BIGINT, comments=STRING, review=STRING),
    "model_classes": MODEL_CLASSES,
    "model_terms": MODEL_TERMS,
    "site_routes": columns(site=STRING, route=STRING),
    "stop_words": columns(route=STRING, word=STRING),
    "embeddings": columns(vec_id=BIGINT, embedding=ArrayType(FloatType()), label=INT),
}


def check_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches. Extra columns are allowed."""
    dtypes = {field.name.lower(): field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
