"""Model backends: sentence encoders and hosted-model clients.

Both are seams.  An encoder maps a list of texts to a float matrix; a
generator maps a list of prompts to ``(status_code, text, error_message)``
triples.  Jobs build a backend once per Python worker and feed it Arrow
batches, so the backend never sees a whole table.

* :class:`HashingEncoder` is the offline default: a signed feature-hashing
  bag of words (tokens are runs of Unicode letters and digits of the
  lower-cased text), L2-normalised.  It needs no model files.
* :class:`OnnxEncoder` runs a sentence-embedding model exported to ONNX with
  its tokenizer file (needs ``onnxruntime`` and ``tokenizers``).
* :class:`HttpGenerator` calls a chat-completions style HTTP endpoint; every
  failure (HTTP error, timeout, no endpoint) becomes a status code and a
  message instead of an exception.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import urllib.error
import urllib.request

import numpy as np
import xxhash

_TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


def worker_cached(factory):
    """Build ``factory()`` once per Python worker process and reuse it.

    The cache lives on the worker's ``sys`` module, which outlives the tasks a
    reused worker runs; the key is the pickled factory, identical for every
    task of a job.
    """
    from pyspark import cloudpickle

    cache = sys.__dict__.setdefault("_qagauge_backends", {})
    key = hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()
    if key not in cache:
        cache[key] = factory()
    return cache[key]


class HashingEncoder:
    """Signed feature hashing of word counts into ``dim`` dimensions."""

    def __init__(self, dim: int = 64, seed: int = 0):
        self.dim = dim
        self.seed = seed

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for row, text in enumerate(texts):
            for token in _TOKEN.findall(text.lower()):
                h = xxhash.xxh64_intdigest(token, seed=self.seed)
                out[row, h % self.dim] += 1.0 if (h >> 63) & 1 == 0 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out.astype(np.float32)


class OnnxEncoder:
    """Mean-pooled sentence embeddings from an ONNX model and its tokenizer.

    A text longer than ``max_length`` tokens is encoded in windows of that
    length, and the mean runs over the tokens of all its windows.
    """

    def __init__(self, model_path: str, tokenizer_path: str, max_length: int = 256, batch: int = 64):
        import onnxruntime
        from tokenizers import Tokenizer

        self.session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.enable_truncation(max_length)
        self.batch = batch
        self.tokenizer.enable_padding()
        self.inputs = {i.name for i in self.session.get_inputs()}

    def __call__(self, texts: list[str]) -> np.ndarray:
        total, tokens = None, np.zeros((len(texts), 1), dtype=np.float32)
        windows = [(row, window) for row, e in enumerate(self.tokenizer.encode_batch(texts))
                   for window in (e, *e.overflowing)]
        for start in range(0, len(windows), self.batch):
            rows, part = zip(*windows[start:start + self.batch])
            summed, count = self._sums(part)
            if total is None:
                total = np.zeros((len(texts), summed.shape[1]), dtype=np.float32)
            np.add.at(total, list(rows), summed)
            np.add.at(tokens, list(rows), count)
        return total / np.maximum(tokens, 1e-9) if total is not None else np.zeros((0, 0), dtype=np.float32)

    def _sums(self, windows) -> tuple[np.ndarray, np.ndarray]:
        """Summed token vectors and number of tokens of each window."""
        longest = max(len(w.ids) for w in windows)
        ids, mask = np.zeros((2, len(windows), longest), dtype=np.int64)
        for row, w in enumerate(windows):
            ids[row, :len(w.ids)], mask[row, :len(w.ids)] = w.ids, w.attention_mask
        feeds = {"input_ids": ids, "attention_mask": mask}
        if "token_type_ids" in self.inputs:
            feeds["token_type_ids"] = np.zeros_like(ids)
        hidden = self.session.run(None, {k: v for k, v in feeds.items() if k in self.inputs})[0]
        weights = mask[..., None].astype(np.float32)
        return (hidden * weights).sum(axis=1).astype(np.float32), weights.sum(axis=1)


class HttpGenerator:
    """One POST per prompt to a chat-completions style endpoint.

    ``url`` and the API key (read from the environment variable named by
    ``api_key_env``) come from the caller; without a URL every call fails
    with status 503, as data.
    """

    def __init__(self, url: str | None, model: str = "default", api_key_env: str | None = None,
                 timeout: float = 60.0):
        self.url = url
        self.model = model
        self.api_key = os.environ.get(api_key_env) if api_key_env else None
        self.timeout = timeout

    def _one(self, prompt: str) -> tuple[int, str | None, str | None]:
        if not self.url:
            return 503, None, "no model endpoint configured"
        body = json.dumps({"model": self.model, "messages": [{"role": "user", "content": prompt}]}).encode()
        headers = {"Content-Type": "application/json"}
        if self.api_key:
            headers["Authorization"] = f"Bearer {self.api_key}"
        request = urllib.request.Request(self.url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                payload = json.loads(response.read().decode("utf-8"))
            text = payload["choices"][0]["message"]["content"]
            return 200, text, None
        except urllib.error.HTTPError as exc:
            return int(exc.code), None, f"HTTP {exc.code}: {exc.reason}"
        except Exception as exc:
            return 503, None, f"{type(exc).__name__}: {exc}"

    def __call__(self, prompts: list[str]) -> list[tuple[int, str | None, str | None]]:
        return [self._one(p) for p in prompts]
