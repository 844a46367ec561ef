"""Pretrained text classifiers as scorers. The executors need onnxruntime and tokenizers."""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np

from gripelens.operators.affect import AffectPrediction, LazyScorer, Scorer

# Maps each ONNX model input to the tokenizer Encoding attribute that supplies it.
_INPUT_TO_ENCODING_ATTR = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def onnx_scorer(folder: str, max_tokens: int = 128) -> Scorer:
    """Return a lazily loaded scorer for the classifier in ``folder``, a local path on every executor.

    The folder holds model.onnx, tokenizer.json and a config.json with id2label. A text longer than
    ``max_tokens`` is scored in windows, taking the length-weighted mean of their probabilities.
    """
    return LazyScorer(partial(_load, folder, max_tokens))


def _load(folder: str, max_tokens: int) -> Scorer:
    import onnxruntime
    from tokenizers import Tokenizer

    labels = json.loads(Path(folder, "config.json").read_text("utf-8"))["id2label"]
    tokenizer = Tokenizer.from_file(str(Path(folder, "tokenizer.json")))
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_tokens)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    model = onnxruntime.InferenceSession(str(Path(folder, "model.onnx")), options)
    input_names = [tensor.name for tensor in model.get_inputs()]

    def predict_proba(window) -> np.ndarray:
        inputs = {
            name: np.array([getattr(window, _INPUT_TO_ENCODING_ATTR[name])], np.int64)
            for name in input_names
        }
        logits = model.run(None, inputs)[0][0].astype(np.float64)
        exp_logits = np.exp(logits - logits.max())
        return exp_logits / exp_logits.sum()

    def score(texts: Sequence[str]) -> Iterator[AffectPrediction]:
        for text in texts:
            encoding = tokenizer.encode(text)
            windows = [encoding, *encoding.overflowing]
            lengths = [max(len(window), 1) for window in windows]
            mean_probas = np.average(
                [predict_proba(window) for window in windows], 0, lengths
            )
            probas = {
                labels[str(label_id)]: float(proba)
                for label_id, proba in enumerate(mean_probas)
            }
            yield AffectPrediction(max(probas, key=probas.get), probas)

    return score
