"""A gated attention network that classifies bags of instances.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018. Bags are
passed as a single instance matrix plus bag offsets, and must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clicksieve.llm.arrays import lengths_to_offsets, expand_run_lengths, sigmoid

_ENCODING, _ATTENTION = 24, 12
_STEPS = 800
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.02
# Gaussian prior on the weights (L2 regularisation). Its effect decreases with the number of bags.
_PRIOR_PRECISION = 2.0


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Network weights. Instances should include a constant feature to provide the encoder bias."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, n_features: int, rng: np.random.Generator) -> AttentionNetwork:
        attn_shape = (_ENCODING, _ATTENTION)
        shapes = (
            (n_features, _ENCODING),
            attn_shape,
            attn_shape,
            (_ATTENTION,),
            (_ENCODING,),
        )
        return cls(
            *(rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes), np.zeros(1)
        )

    @classmethod
    def fit(
        cls, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Minimise bag-level log loss using Adam, with the learning rate decaying to zero."""
        rng = np.random.default_rng(0)
        network = cls.initial(instances.shape[1], rng)
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        sizes = np.diff(offsets)
        for step in range(1, _STEPS + 1):
            bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            bag_indices, positions = expand_run_lengths(sizes[bags])
            batch = instances[offsets[bags][bag_indices] + positions]
            grads = network.gradients(
                batch, lengths_to_offsets(sizes[bags]), labels[bags]
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, grad, exp_avg, exp_avg_sq in zip(
                network, grads, exp_avgs, exp_avg_sqs
            ):
                grad = grad + _PRIOR_PRECISION / max(len(labels), 100) * weights
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                weights -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return network

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        starts, sizes = offsets[:-1], np.diff(offsets)
        encoded = np.tanh(instances @ self.encoder)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.focus
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts).repeat(sizes)
        )
        attention /= np.add.reduceat(attention, starts).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid(pooled @ self.head + self.bias)
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Compute the gradients of the mean log loss with respect to the weights."""
        encoded, content, gate, attention, pooled, scores = self.forward(
            instances, offsets
        )
        sizes = np.diff(offsets)
        d_logits = (scores - labels) / len(labels)
        weighted_grad = d_logits.repeat(sizes) * attention
        d_attn_logits = weighted_grad * (
            encoded @ self.head - (pooled @ self.head).repeat(sizes)
        )
        d_product = np.outer(d_attn_logits, self.focus)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded_via_attn = d_content @ self.content.T + d_gate @ self.gate.T
        d_encoded = np.outer(weighted_grad, self.head) + d_encoded_via_attn
        return AttentionNetwork(
            encoder=instances.T @ (d_encoded * (1 - encoded**2)),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            focus=(content * gate).T @ d_attn_logits,
            head=pooled.T @ d_logits,
            bias=d_logits.sum(keepdims=True),
        )
