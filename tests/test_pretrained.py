"""Tests for inference with exported language models, using stub models that count known words."""

import json
import math
from pathlib import Path

import pytest

from gripelens.plans.affect import pretrained_affect_scoring
from tests.compare import assert_same_rows
from tests.tables import response

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

FLOAT, INT64 = 1, 7


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def export_word_counter(model_dir: Path, label_by_word: dict[str, str]) -> str:
    """Export an ONNX classifier whose logit for each label is the count of that label's word."""

    def encode_tensor(name: str, shape: list[int], values: list[int]) -> bytes:
        return encode_protobuf(
            *((1, n) for n in shape), (2, INT64), *((7, v) for v in values), (8, name)
        )

    def encode_node(
        op_type: str, inputs: list[str], output: str, **attributes: int
    ) -> bytes:
        attribute_fields = [
            (5, encode_protobuf((1, key), (3, value), (20, 2)))
            for key, value in attributes.items()
        ]
        return encode_protobuf(
            *((1, name) for name in inputs),
            (2, output),
            (4, op_type),
            *attribute_fields
        )

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    graph = encode_protobuf(
        (1, encode_node("Gather", ["votes", "input_ids"], "by_word")),
        (1, encode_node("ReduceSum", ["by_word", "axes"], "counts", keepdims=0)),
        (1, encode_node("Cast", ["counts"], "logits", to=FLOAT)),
        (2, "word_counter"),
        (5, encode_tensor("votes", [3, 2], [0, 0, 1, 0, 0, 1])),
        (5, encode_tensor("axes", [1], [1])),
        (11, encode_value_info("input_ids", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    )
    model_dir.mkdir()
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    labels = dict(enumerate(label_by_word.values()))
    (model_dir / "config.json").write_text(json.dumps({"id2label": labels}))
    vocabulary = {word: n for n, word in enumerate(["?", *label_by_word])}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def test_exported_models_score_comments_without_truncation(
    spark, workspace_with, tmp_path
):
    texts = ["mal", "todo bien", "", "hola " * 128 + "bien " * 128]
    rows = [response(n, comments=text) for n, text in enumerate(texts)]
    predictions_df = pretrained_affect_scoring(
        spark,
        workspace_with(survey_responses=rows).inputs.root.path,
        export_word_counter(tmp_path / "sentiment", {"mal": "NEG", "bien": "POS"}),
        export_word_counter(tmp_path / "emotion", {"mal": "anger", "bien": "joy"}),
    )
    expected_probability = math.e / (1 + math.e)
    assert_same_rows(
        predictions_df,
        [
            (0, "NEG", expected_probability, "anger", expected_probability),
            (1, "POS", expected_probability, None, None),
            (2, "NEG", 0.5, "anger", 0.5),
            (3, "POS", 0.75, None, None),
        ],
    )
