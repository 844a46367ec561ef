"""Builders for test input tables. All comments, IDs and malformed values are synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gripelens.sources.schemas import INPUTS

CONFIG_TABLES = ("site_routes", "stop_words", "model_classes", "model_terms")
BATCH_DATE = datetime(2024, 1, 3)
LATE_DELIVERY_REASON = "Demoras en la entrega"

EDGE_CASE_COMMENTS = [
    "",
    "   ",
    "\t\n",
    "x",
    "a b c",
    "__ _",
    "No",
    "no sé",
    "Nada",
    "Toda",
    "Sí",
    "Mejorar.",
    "Sin comentarios.",
    "!\nno",
    "\nno llegó",
    "llegaron\n!",
    "el\tenvío\r\ncarísimo, el envío",
    "envío carísimo",
    "straße Æther œuvre 2º 3ª",
    "mal mal mal mal",
    "Очень плохо 配送 😡",
    "tarde otra vez",
    ' a|b "c" \\N \\n \\134 null ',
    "la entrega tardó demasiado y el vendedor no respondió. " * 400,
]


def response(survey_id: int, **overrides) -> dict:
    """Build a Spanish detractor response on the batch date, with ``survey_id`` as its order ID."""
    return {
        "survey_id": survey_id,
        "site": "MLA",
        "rol": "B",
        "buyer_id": survey_id,
        "order_id": survey_id,
        "end_date": BATCH_DATE + timedelta(hours=12),
        "nota_nps": 2,
        "nps": -1,
        "detraction_reason_nps": LATE_DELIVERY_REASON,
        "comments": "La entrega tardó una eternidad",
        "shipping_seller": "xd",
        "loaded_at": BATCH_DATE + timedelta(hours=13),
        **overrides,
    }


def published(order_id: int | None, **overrides) -> dict:
    """Build a published prediction row for the response with the same ID."""
    return {
        "ord_order_id": order_id,
        "cus_cust_id": order_id,
        "nps": 2,
        "comment": "La entrega tardó una eternidad",
        "response_end_dt": date(2023, 12, 1),
        "detraction_reason_1": "Producto dañado",
        "detraction_reason_1_prob": 0.6,
        "detraction_reason_2": LATE_DELIVERY_REASON,
        "detraction_reason_2_prob": 0.4,
        "sentiment": "",
        "sentiment_prob": 1.0,
        "negative_emotion": "",
        "negative_emotion_prob": 1.0,
        "aud_from_interface": "earlier_model",
        "aud_ins_dttm": datetime(2023, 12, 4, 6),
        "aud_upd_dttm": datetime(2023, 12, 4, 6),
        "aud_transaction_id": 0,
        **overrides,
    }


def staged(order_id: int | None, **overrides) -> dict:
    """Build a loosely typed staged score row that can be cast to the published schema."""
    raw_values = {
        "nps": 2.0,
        "detraction_reason_1_prob": "0.75",
        "detraction_reason_2_prob": "4e-05",
        "aud_ins_dttm": "2024-01-06 05:00:00",
        "aud_upd_dttm": "2024-01-06 05:00:00",
    }
    return published(order_id, **{**raw_values, **overrides})


def affect(survey_id: int, hours: float = 14, **overrides) -> dict:
    """Build external sentiment and emotion predictions, scored ``hours`` after ``BATCH_DATE``."""
    return {
        "survey_id": survey_id,
        "scored_at": BATCH_DATE + timedelta(hours=hours),
        "sentiment": {"output": "NEG", "probas": {"NEG": 0.75, "POS": 0.25}},
        "emotion": {"output": "anger", "probas": {"anger": 0.5, "joy": 0.5}},
        **overrides,
    }


def write_parquet_file(table: str, rows: list[dict], path: Path) -> None:
    """Write rows of one input table as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(INPUTS[table])), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_inputs(config_dir: str, output_dir: Path, **rows: list[dict]) -> str:
    """Write every input table, using ``rows`` where provided.

    Omitted config tables are copied from ``config_dir``; other omitted tables are written empty.
    """
    for table in INPUTS:
        default_rows = read_rows(config_dir, table) if table in CONFIG_TABLES else []
        write_parquet_file(
            table,
            rows.get(table, default_rows),
            output_dir / f"{table}.parquet" / "0.parquet",
        )
    return str(output_dir)


def write_edge_case_inputs(data_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``data_dir`` to ``output_dir`` and append edge-case rows."""
    edge_cases = {
        "survey_responses": _make_edge_case_responses(),
        "reason_predictions": _make_edge_case_predictions(),
        "staged_scores": _make_edge_case_staged_scores(),
        "affect_scores": _make_edge_case_affect(),
        "labelled_es": _make_edge_case_examples("detraction_reason"),
        "labelled_pt": _make_edge_case_examples("review"),
        "stop_words": [
            {"route": "es", "word": word} for word in ("", "a.c", "otra vez", "(")
        ],
        "embeddings": _make_edge_case_embeddings(),
    }
    rows = {
        table: read_rows(data_dir, table) + extra_rows
        for table, extra_rows in edge_cases.items()
    }
    return write_inputs(data_dir, output_dir, **rows)


def _make_null_variants(
    row_factory, first_id: int, table: str, never: tuple[str, ...] = ()
) -> list[dict]:
    columns = [column for column in INPUTS[table].names if column not in never]
    return [
        {**row_factory(first_id + n), column: None} for n, column in enumerate(columns)
    ]


def _make_edge_case_responses() -> list[dict]:
    epsilon = timedelta(microseconds=1)
    month = timedelta(hours=720)
    load_deadline = BATCH_DATE + timedelta(days=3, hours=6)
    boundary_times = [
        BATCH_DATE - epsilon,
        BATCH_DATE,
        BATCH_DATE + timedelta(days=1) - epsilon,
    ]
    repeat_times = [
        BATCH_DATE - 3 * month - epsilon,
        BATCH_DATE - 2 * month,
        BATCH_DATE - month,
        BATCH_DATE,
    ]
    return [
        *(
            response(100 + n, comments=text)
            for n, text in enumerate(EDGE_CASE_COMMENTS)
        ),
        *(
            response(200 + n, comments=text, site="MLB")
            for n, text in enumerate(EDGE_CASE_COMMENTS)
        ),
        *_make_null_variants(response, 300, "survey_responses", never=("survey_id",))
        * 2,
        *(
            response(400 + n, end_date=ts, order_id=400)
            for n, ts in enumerate(boundary_times)
        ),
        response(403, end_date=BATCH_DATE + timedelta(days=1)),
        *(
            response(410 + n, end_date=ts, buyer_id=410)
            for n, ts in enumerate(repeat_times)
        ),
        response(414, end_date=BATCH_DATE, buyer_id=410, detraction_reason_nps=None),
        *(response(420 + n, loaded_at=load_deadline + n * epsilon) for n in range(2)),
        *(response(430, site=site) for site in ("MLA", "MLB", "mla", " MLA", "XXX")),
        *(
            response(440, nota_nps=score, nps=flag)
            for score, flag in ((9, -1), (11, 1), (7, 5))
        ),
        *(response(450, comments=text) for text in (None, "a", "é", "😡", "￿")),
        response(451, loaded_at=None, nps=1),
        response(451),
        response(460, rol="b"),
        response(470, order_id=-1),
        response(
            480, order_id=480, comments="Sí", end_date=BATCH_DATE - timedelta(days=2)
        ),
        response(481, order_id=480),
        response(490, end_date=datetime(1969, 12, 31, 23), buyer_id=410),
        *(response(500 + n) for n in range(20)),
        response(520, order_id=500),
        response(521, order_id=501, site="MLB"),
        response(522, comments="Sí"),
    ]


def _make_edge_case_predictions() -> list[dict]:
    return [
        *_make_null_variants(published, 502, "reason_predictions") * 2,
        *(published(order_id) for order_id in (-1, 500, 500, 501, 600)),
        published(500, aud_ins_dttm=None),
        published(500, sentiment_prob=math.nan),
        published(522, comment="Sí"),
        published(601, aud_ins_dttm=datetime(2023, 3, 26, 2, 30, 0, 123456)),
        *(
            published(602, detraction_reason_1_prob=p)
            for p in (math.nan, math.inf, -0.5, 1e-300)
        ),
        *(
            published(603, comment=text, detraction_reason_1="")
            for text in EDGE_CASE_COMMENTS
        ),
        published(
            604, sentiment=None, negative_emotion="fear", negative_emotion_prob=math.nan
        ),
    ]


def _make_edge_case_staged_scores() -> list[dict]:
    raw_probs = (
        "",
        " ",
        "0,25",
        "nan",
        "1.5",
        "-0.1",
        ".5",
        "0.5\n",
        "0.5d",
        "1e999",
        "1E-2",
        "٠",
    )
    raw_timestamps = (
        "2024-02-30 00:00:00",
        "2024-01-06 24:00:00",
        "2024-01-06T05:00:00",
        "2024-1-6 5:0:0",
    )
    scores = (3.7, -3.7, math.nan, math.inf, 2.0**63, -(2.0**63), 1e300)
    return [
        *_make_null_variants(staged, 700, "staged_scores"),
        *(
            staged(720 + n, detraction_reason_2_prob=text)
            for n, text in enumerate(raw_probs)
        ),
        *(staged(740 + n, aud_upd_dttm=text) for n, text in enumerate(raw_timestamps)),
        *(staged(750 + n, nps=score) for n, score in enumerate(scores)),
        *(staged(760, sentiment_prob=p) for p in (None, 0.5, math.nan, 2.0)),
        *(staged(order_id) for order_id in range(500, 520)),
        staged(600, aud_upd_dttm="2023-12-04 06:00:00"),
    ]


def _make_edge_case_affect() -> list[dict]:
    return [
        *(affect(200, hours) for hours in (12.99, 13, 13, 37, 37.01)),
        affect(201),
        affect(201, 15, sentiment=None, emotion=None),
        affect(202, sentiment={"output": None, "probas": {"NEG": 1.0}}),
        affect(203, sentiment={"output": "NEU", "probas": None}),
        affect(204, emotion={"output": "joy", "probas": {"joy": 1.0}}),
        affect(205, emotion={"output": "Joy", "probas": {"joy": 1.0}}),
        affect(207, sentiment={"output": "NEG", "probas": {"NEG": math.nan}}),
        *(affect(survey_id) for survey_id in range(500, 520)),
        affect(520, sentiment=None),
    ]


def _make_edge_case_examples(label_column: str) -> list[dict]:
    examples = [
        *((text, LATE_DELIVERY_REASON) for text in EDGE_CASE_COMMENTS),
        *[("llegó roto otra vez", "Producto dañado")] * 9,
        *[("x", "Costo del envío")] * 3,
        ("el", "Only empty text"),
        ("único caso", "Única"),
        ("etiqueta rara", 'it\'s "odd" \\'),
        (None, LATE_DELIVERY_REASON),
        ("sin etiqueta", None),
    ]
    return [
        {"example_id": -n, "comments": text, label_column: label}
        for n, (text, label) in enumerate(examples, start=1)
    ]


def _make_edge_case_embeddings() -> list[dict]:
    valid = [0.5] * 64
    malformed = [
        None,
        [],
        valid[1:],
        [None, *valid[1:]],
        [math.nan, *valid[1:]],
        [math.inf] * 64,
    ]
    rows = [
        *((vector, 1) for vector in malformed),
        (valid, None),
        (valid, 77),
        *[(valid, 78)] * 8,
    ]
    return [
        {"vec_id": -n, "embedding": vector, "label": label}
        for n, (vector, label) in enumerate(rows, start=1)
    ]
