"""A small gated recurrent network for word sequences, trained and run in numpy.

Words are given as classes and, for frequent words, a place in their class. The output is factored:
first the class of the next word, then, in classes of frequent words, the word. That takes two short
softmaxes instead of one over the vocabulary. Training is truncated backpropagation: gradients stop
at the edge of a window, the state goes on. Scoring carries the state to the end of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASS_WORDS = 32
WINDOW = 64
# Predictions are made for this many words at a time, so that arrays stay in the processor's cache.
PREDICTED_TOGETHER = 2048


def sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.exp(-np.maximum(x, -80))  # a smaller value would overflow
    out += 1
    return np.reciprocal(out, out=out)


def softmax(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probabilities in each row, in place of ``x``, and the log of the ``chosen`` one."""
    x -= x.max(axis=1, keepdims=True)
    logs = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    x /= total[:, None]
    return x, logs - np.log(total)


@dataclass
class Network:
    """Weights by name. Inputs 0 to n are frequent words, class by class; after them one per other class.

    A word is its input number; ``frequent`` counts the classes that hold frequent words.
    """

    frequent: int
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, word_counts: np.ndarray, other_counts: np.ndarray, hidden: int = 32, inputs: int = 24,
            seed: int = 11) -> Network:
        """Starts out as the unigram model: ``word_counts`` of the frequent words, a multiple of a class's
        size, and ``other_counts`` of the other classes."""
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        classes = word_counts.reshape(-1, CLASS_WORDS)
        mass = np.concatenate([classes.sum(axis=1), other_counts]).astype(float)
        return cls(len(classes), {
            "embedding": small(len(word_counts) + len(other_counts), inputs), "input": small(inputs, 3 * hidden),
            "input bias": np.zeros(3 * hidden, np.float32), "state": small(hidden, 3 * hidden),
            "class": np.zeros((hidden, len(mass)), np.float32), "class bias": np.log(mass + 0.1).astype(np.float32),
            "word": np.zeros((len(classes), hidden, CLASS_WORDS), np.float32),
            # A place without a word (count 0) keeps no noticeable probability.
            "word bias": np.where(classes > 0, np.log(np.maximum(classes, 1e-12)), -30).astype(np.float32)})

    def class_of(self, words: np.ndarray) -> np.ndarray:
        frequent = self.frequent * CLASS_WORDS
        return np.where(words < frequent, words // CLASS_WORDS, words - frequent + self.frequent)

    def step(self, projected: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates that led to it."""
        n = state.shape[1]
        recurrent = state @ self.weights["state"]
        gates = sigmoid(projected[:, :2 * n] + recurrent[:, :2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(projected[:, 2 * n:] + reset * recurrent[:, 2 * n:])
        return state + update * (new - state), update, reset, new, recurrent[:, 2 * n:]

    def by_class(self, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order that puts words of one class together, and where each class of frequent words then stands."""
        classes = self.class_of(words)
        order = np.argsort(classes, kind="stable")
        edges = np.searchsorted(classes[order], np.arange(self.frequent + 1)).tolist()
        return order, [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]

    def predictions(self, states: np.ndarray, words: np.ndarray,
                    parts: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For words in the order of ``by_class``: the classes' probabilities, those of the words in the right class
        (frequent words only) and the natural log of each word's own probability."""
        w = self.weights
        classes, logs = softmax(states @ w["class"] + w["class bias"], self.class_of(words))
        frequent = parts[-1][1].stop if parts else 0
        inside = np.empty((frequent, CLASS_WORDS), states.dtype)
        for k, rows in parts:
            np.matmul(states[rows], w["word"][k], out=inside[rows])
            inside[rows] += w["word bias"][k]
        inside, more = softmax(inside, words[:frequent] % CLASS_WORDS)
        logs[:frequent] += more
        return classes, inside, logs

    def log_probability(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each word's class and, if frequent, of the word in it."""
        out = np.empty(len(words), states.dtype)
        for at in range(0, len(words), PREDICTED_TOGETHER):
            some = words[at:at + PREDICTED_TOGETHER]
            order, parts = self.by_class(some)
            out[at + order] = self.predictions(states[at + order], some[order], parts)[2]
        return out

    def score(self, words: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
        """Summed log-probability of each text. ``words`` holds the texts one after another, none empty;
        each is read as if the word ``first`` came before it."""
        w = self.weights
        projection = w["embedding"] @ w["input"] + w["input bias"]
        order = np.argsort(-lengths, kind="stable")
        starts, left = (np.cumsum(lengths) - lengths)[order], lengths[order]
        scores = np.zeros(len(lengths))
        state = np.zeros((len(lengths), len(w["state"])), np.float32)
        before = np.full(len(lengths), first)
        for at in range(0, int(left[0]) if len(left) else 0, WINDOW):
            states, seen, texts = [], [], []
            for t in range(at, min(at + WINDOW, int(left[0]))):
                active = np.searchsorted(-left, -t, side="left")  # the texts longer than t
                state = self.step(projection[before[:active]], state[:active])[0]
                before = words[starts[:active] + t]
                states.append(state)
                seen.append(before)
                texts.append(np.arange(active))
            texts = np.concatenate(texts)
            scores += np.bincount(texts, self.log_probability(np.concatenate(states), np.concatenate(seen)), len(scores))
        out = np.empty(len(scores))
        out[order] = scores
        return out

    def gradients(self, words: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """For a window (streams by time, one word more than predictions): gradients of the mean loss, the
        state after it, and the loss."""
        w, (streams, steps), n = self.weights, (words.shape[0], words.shape[1] - 1), state.shape[1]
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        read, target = words[:, :-1].T.ravel(), words[:, 1:].T.ravel()  # step by step
        embedded = w["embedding"][read]
        projected = (embedded @ w["input"] + w["input bias"]).reshape(steps, streams, -1)
        states = np.empty((steps + 1, *state.shape), projected.dtype)
        update, reset, new, candidate = (np.empty((steps, *state.shape), projected.dtype) for _ in range(4))
        states[0] = state
        for t in range(steps):
            states[t + 1], update[t], reset[t], new[t], candidate[t] = self.step(projected[t], states[t])

        order, parts = self.by_class(target)
        after, target, scale = states[1:].reshape(-1, n)[order], target[order], 1.0 / len(target)
        off, inside, logs = self.predictions(after, target, parts)
        off[np.arange(len(off)), self.class_of(target)] -= 1
        inside[np.arange(len(inside)), target[:len(inside)] % CLASS_WORDS] -= 1
        grads["class"], grads["class bias"] = after.T @ off * scale, off.sum(axis=0) * scale
        sorted_slopes = off @ w["class"].T
        for k, rows in parts:
            grads["word"][k], grads["word bias"][k] = after[rows].T @ inside[rows] * scale, inside[rows].sum(axis=0) * scale
            sorted_slopes[rows] += inside[rows] @ w["word"][k].T
        to_states = np.empty_like(sorted_slopes)
        to_states[order] = sorted_slopes * scale
        to_states = to_states.reshape(steps, streams, n)

        # What a step's slope is multiplied by on its way to the gates, for all steps at once.
        keep = 1 - update
        to_new, to_update, to_reset = update * (1 - new**2), (new - states[:-1]) * update * keep, candidate * reset * (1 - reset)
        recurrent, back = np.empty_like(projected), np.ascontiguousarray(w["state"].T)
        later = np.zeros_like(state)
        for t in range(steps - 1, -1, -1):
            slope = to_states[t] + later
            to_new[t] *= slope
            np.multiply(slope, to_update[t], out=recurrent[t, :, :n])
            np.multiply(to_new[t], to_reset[t], out=recurrent[t, :, n:2 * n])
            np.multiply(to_new[t], reset[t], out=recurrent[t, :, 2 * n:])
            later = slope * keep[t] + recurrent[t] @ back
        grads["state"] = states[:-1].reshape(-1, n).T @ recurrent.reshape(steps * streams, -1)
        recurrent[:, :, 2 * n:] = to_new
        flat = recurrent.reshape(steps * streams, -1)
        grads["input"], grads["input bias"] = embedded.T @ flat, flat.sum(axis=0)
        size = embedded.shape[1]
        places = (read[:, None] * size + np.arange(size)).ravel()
        grads["embedding"] += np.bincount(places, (flat @ w["input"].T).ravel(), w["embedding"].size).reshape(-1, size)
        return grads, states[-1], -float(logs.sum()) * scale

    def train(self, words: np.ndarray, streams: int = 128, window: int = 24, rate: float = 0.01,
              last_rate: float = 0.001, least_updates: int = 600) -> float:
        """Adam over one long sequence, read as parallel streams (fewer if it is short), and read again until
        there have been ``least_updates``. Returns the mean loss of the last tenth."""
        streams = max(1, min(streams, len(words) // (2 * window)))
        length = len(words) // streams
        passes = -(-least_updates // max(1, (length - 1) // window))
        table, losses = words[:length * streams].reshape(streams, length), []
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        updates = passes * max(0, (length - 1) // window)
        for _ in range(passes if length > window else 0):
            state = np.zeros((streams, len(self.weights["state"])), np.float32)
            for at in range(0, length - window, window):
                grads, state, loss = self.gradients(table[:, at:at + window + 1], state)
                losses.append(loss)
                n = len(losses)
                speed = (rate + (last_rate - rate) * n / (updates + 1)) * (1 - 0.999**n)**0.5 / (1 - 0.9**n)
                for name, slope in grads.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope**2 - square[name])
                    self.weights[name] -= speed * mean[name] / (np.sqrt(square[name]) + 1e-8)
        return float(np.mean(losses[-len(losses) // 10:])) if losses else float("nan")
