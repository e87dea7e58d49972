"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from modelyard.llm.char_cnn import CharNetwork
from tests.llm.corpora import prose

EDGE_CASE_TEXTS = [
    'é\U0001f600 PassWord\' :  "hunter2.x" and api_key=short apikey=token=abcdefgh',
    "token=secret: abcdefgh token=\nabcdefgh to\u212aen=abcdefgh \u017fecret=abcdefgh",
    "secret="
    + "0a" * 12
    + " "
    + "f" * 23
    + " token:AKIA"
    + "B7" * 8
    + " AKIA"
    + "B" * 15,
    "AKIA" + "0" * 24,
    prose("far", 20_000) + " passwd=at-the-very-end",
]


def find_pattern_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork.initial(rng)
    labels = np.array([1, 0, 1])
    examples = [
        (b"key = ", b"a8Xk29Lq", b" end"),
        (b"", b"w", b""),
        (b"x", b"0123456789abcdef", b""),
    ]

    def compute_loss(perturbed_network: CharNetwork) -> float:
        logits = perturbed_network.logits(examples)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, param, gradient in zip(
        network._fields, network, network.gradients(examples, labels)
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        loss_delta = compute_loss(
            network._replace(**{name: param + step})
        ) - compute_loss(network._replace(**{name: param - step}))
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)
    assert network.logits(examples)[1] == pytest.approx(
        network.logits(examples[1:2])[0]
    )
