"""A small gated recurrent network that predicts words, in numpy.

Words are numbered by frequency; 0 is the end of a text.  The softmax is factored
into classes: the first ``CLASSES`` hold ``CLASS_WORDS`` numbers each, predicted
one by one, and the last holds all rarer words, whose shares within it come from
their counts.  A new network predicts every word by its count alone, so training
starts from there.

Arrays have features as rows and tokens as columns.  Token streams run side by side as columns.  A window of ``WINDOW`` steps is
computed at a time; the state is carried into the next window, and cleared where
a text begins.  Gradients go back to the start of a window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

STATE, EMBEDDING = 16, 8
CLASSES, CLASS_WORDS = 16, 64
#: Numbers below this are predicted one by one.
FREQUENT = CLASSES * CLASS_WORDS
#: Rarer words share this many embeddings.
RARE_ROWS = 3072
WINDOW = 16
STREAMS = 512
LEARNING_RATE = 0.05

Network = dict[str, np.ndarray]


def new_network(counts: np.ndarray, rare: int) -> Network:
    """``counts``: how often each frequent number occurs; ``rare``: the occurrences of all other words."""
    rng = np.random.default_rng(0)
    counts = np.pad(counts.astype(np.float64), (0, FREQUENT - len(counts))).reshape(CLASSES, CLASS_WORDS) + 1e-3
    of_class = np.append(counts.sum(1), rare + 1)
    weights = {
        "embedding": rng.normal(0, 1, (EMBEDDING, FREQUENT + RARE_ROWS)),
        "input": np.pad(rng.normal(0, 0.5 * EMBEDDING ** -0.5, (3 * STATE, EMBEDDING)), ((0, 0), (0, 1))),
        "inner": rng.normal(0, STATE ** -0.5, (3 * STATE, STATE)),
        "class": np.zeros((CLASSES + 1, STATE + 1)),
        "word": np.zeros((CLASSES, CLASS_WORDS, STATE + 1)),
    }
    weights["class"][:, -1] = np.log(of_class / of_class.sum())
    weights["word"][:, :, -1] = np.log(counts / counts.sum(1, keepdims=True))
    network = {k: v.astype(np.float32) for k, v in weights.items()}
    return network | {f"{k} seen": np.full_like(v, 1e-6) for k, v in network.items()}


def side_by_side(starts: np.ndarray, lengths: np.ndarray, streams: int = STREAMS) -> Iterator[np.ndarray]:
    """Windows of token places, (steps, streams), over pieces laid end to end in streams of about equal length.

    Streams that have ended leave the window; the others come first.  -1 pads.
    """
    loads = [(0, i) for i in range(min(streams, len(starts)))]
    held: list[list[int]] = [[] for _ in loads]
    for piece in np.argsort(-lengths, kind="stable").tolist():
        load, i = heapq.heappop(loads)
        held[i].append(piece)
        heapq.heappush(loads, (load + int(lengths[piece]), i))
    order = sorted(loads, reverse=True)
    ends = np.array([load for load, _ in order])
    # Where each stream's next tokens are: its pieces are read one after another.
    columns = [np.concatenate([np.arange(starts[p], starts[p] + lengths[p], dtype=np.int32) for p in held[i]]) for _, i in order]
    for at in range(0, int(ends[0]) if len(ends) else 0, WINDOW):
        window = np.full((WINDOW, int((ends > at).sum())), -1, np.int32)
        for j in range(window.shape[1]):
            some = columns[j][at:at + WINDOW]
            window[:len(some), j] = some
        yield window


def with_one(rows: np.ndarray) -> np.ndarray:
    """The rows, and a row of ones for the bias."""
    return np.concatenate([rows, np.ones((1, rows.shape[1]), np.float32)])


def embedding_of(numbers: np.ndarray) -> np.ndarray:
    return np.where(numbers < FREQUENT, numbers, FREQUENT + numbers % RARE_ROWS)


def states(network: Network, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """The state after each step of a window, (steps, features, streams), and what going back needs."""
    within, at = (inputs != 0).astype(np.float32), embedding_of(inputs)
    half = np.float32(0.5)
    out, kept = np.empty((len(inputs), *state.shape), np.float32), []
    for t in range(len(inputs)):
        embedded = with_one(network["embedding"].take(at[t], 1))
        before = state * within[t]
        given, inner = network["input"] @ embedded, network["inner"] @ before
        # The logistic function of x is (1 + tanh(x / 2)) / 2.
        gate = given[:2 * STATE]
        gate += inner[:2 * STATE]
        gate *= half
        np.tanh(gate, out=gate)
        gate *= half
        gate += half
        new = np.tanh(given[2 * STATE:] + gate[STATE:] * inner[2 * STATE:])
        state = out[t] = new + gate[:STATE] * (before - new)
        kept.append((embedded, before, inner[2 * STATE:], gate, new))
    return out, [within, kept]


def softmax(scores: np.ndarray, chosen: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the ``chosen`` rows, and all probabilities."""
    picked = scores[chosen]
    shares = np.exp(np.minimum(scores, 80, out=scores), out=scores)
    sums = shares.sum(0)
    shares /= sums
    return picked - np.log(sums), shares


def predict(network: Network, state: np.ndarray, target: np.ndarray, learn: dict | None = None) -> np.ndarray:
    """Natural log probability of each target, rare words as their class; with ``learn``, gradients of the mean loss go there."""
    kind = np.minimum(target // CLASS_WORDS, CLASSES).astype(np.int16)
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    state, kind, target = with_one(state.take(order, 1)), kind[order], target[order]
    places, size = np.arange(len(target)), np.float32(1 / len(target))
    found, shares = softmax(network["class"] @ state, (kind, places))
    if learn is not None:
        shares[kind, places] -= 1
        shares *= size
        learn["class"], learn["word"] = shares @ state.T, np.zeros_like(network["word"])
        back = network["class"][:, :-1].T @ shares
    for k in np.flatnonzero(np.diff(bounds)):
        at = slice(bounds[k], bounds[k + 1])
        chosen = (target[at] % CLASS_WORDS, places[:bounds[k + 1] - bounds[k]])
        more, shares = softmax(network["word"][k] @ state[:, at], chosen)
        found[at] += more
        if learn is not None:
            shares[chosen] -= 1
            shares *= size
            learn["word"][k] = shares @ state[:, at].T
            back[:, at] += network["word"][k, :, :-1].T @ shares
    if learn is not None:
        learn["state"] = np.empty_like(back)
        learn["state"][:, order] = back
    out = np.empty_like(found)
    out[order] = found
    return out


def go_back(network: Network, from_output: np.ndarray, kept: list, learn: dict) -> np.ndarray:
    """Gradients of the gates' weights, through all steps of a window; returns those of the embeddings."""
    within, steps = kept
    out = np.empty((EMBEDDING, *within.shape), np.float32)
    learn["input"], learn["inner"] = np.zeros_like(network["input"]), np.zeros_like(network["inner"])
    later = np.zeros_like(from_output[0])
    for t in range(len(steps) - 1, -1, -1):
        embedded, before, inner, gate, new = steps[t]
        error = from_output[t] + later
        keep, reset = gate[:STATE], gate[STATE:]
        to_new = error * (1 - keep) * (1 - new * new)
        to_gate = np.concatenate([error * (before - new), to_new * inner]) * gate * (1 - gate)
        given, to_inner = np.concatenate([to_gate, to_new]), np.concatenate([to_gate, to_new * reset])
        learn["input"] += given @ embedded.T
        learn["inner"] += to_inner @ before.T
        out[:, t] = network["input"][:, :-1].T @ given
        later = (error * keep + network["inner"].T @ to_inner) * within[t]
    return out


def train(network: Network, tokens: np.ndarray) -> None:
    """Adjust the network to a stream of tokens, every text closed by 0; the stream is cut into equal pieces."""
    streams = int(np.clip(len(tokens) // (8 * WINDOW), 1, STREAMS))
    cuts = np.linspace(0, len(tokens), streams + 1).astype(np.int64)
    before = np.concatenate([[0], tokens[:-1]])
    state = np.zeros((STATE, streams), np.float32)
    for places in side_by_side(cuts[:-1], np.diff(cuts), streams):
        real = places >= 0
        inputs = np.where(real, before[places], 0)
        out, kept = states(network, inputs, state[:, :places.shape[1]])
        state = out[-1]
        learn: dict = {}
        predict(network, out.transpose(1, 0, 2)[:, real], tokens[places[real]], learn)
        from_output = np.zeros_like(out)
        from_output.transpose(1, 0, 2)[:, real] = learn.pop("state")
        rows = go_back(network, from_output, kept, learn).reshape(EMBEDDING, -1)
        at = embedding_of(inputs).ravel()
        learn["embedding"] = np.stack([np.bincount(at, row, FREQUENT + RARE_ROWS) for row in rows]).astype(np.float32)
        for name, change in learn.items():  # Adagrad
            network[f"{name} seen"] += change * change
            network[name] -= LEARNING_RATE * change / np.sqrt(network[f"{name} seen"])


def log_probabilities(network: Network, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log probability of each text between ``offsets``, rare words as their class; the state runs through whole texts."""
    before = np.concatenate([[0], tokens[:-1]])
    found = np.zeros(len(tokens))
    state = np.zeros((STATE, STREAMS), np.float32)
    for places in side_by_side(offsets[:-1], np.diff(offsets)):
        real = places >= 0
        out, _ = states(network, np.where(real, before[places], 0), state[:, :places.shape[1]])
        state = out[-1]
        found[places[real]] = predict(network, out.transpose(1, 0, 2)[:, real], tokens[places[real]])
    return np.add.reduceat(found, offsets[:-1]) if len(offsets) > 1 else np.zeros(0)
