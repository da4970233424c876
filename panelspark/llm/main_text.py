"""Main text of html pages by a recurrent block labeller.

A page is read as its sequence of text blocks. Each block becomes a vector: the hashed names of the
elements around it, its hashed words, and its length and share of links. A bidirectional LSTM reads the
whole sequence both ways, so each block is judged with all blocks before and after it in view. Blocks
judged to belong to the article are joined in page order by single spaces.

The network is trained on composed example pages; training takes seconds and gives the same weights on
every run. Tasks read pages in groups of similar length, so memory follows the longest page.

Nulls and odd rows: a null or blank page, or one without an article, has an empty text; every row is
returned, also repeated rows and rows without an id. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.page_blocks import Block, page_blocks
from panelspark.llm.page_examples import example_page
from panelspark.session import ship_package

#: Dimensions of hashed element names and of hashed words, and units of each reading direction.
PATH, WORDS, UNITS = 1021, 32, 16
#: Example pages trained on, and passes over them.
PAGES, PASSES = 1500, 14
#: Words of a block up to which each counts fully; those of a longer block share the weight of so many.
FULL_WORDS = 12
#: Blocks read in one step over a group of pages.
STEP_BLOCKS = 8_000


@lru_cache(100_000)
def _place(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % size


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row for each block of a page."""
    out = np.zeros((len(blocks), PATH + WORDS + 4), np.float32)
    for k, b in enumerate(blocks):
        out[k, [_place(n, PATH) for n in b.path]] = 1
        words = [_place(w, WORDS) for w in b.text.lower().split(" ")]
        out[k, PATH : PATH + WORDS] = np.bincount(words, minlength=WORDS) * (0.1 * min(1.0, FULL_WORDS / len(words)))
        out[k, -4:] = np.log1p(len(b.text)) / 5, min(b.linked / len(b.text), 1), b.text[-1] in ".!?", 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with a logistic output for every block."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        size = PATH + WORDS + 4
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights[way + ".x"] = draw.normal(0, 0.1, (size, 4 * UNITS)).astype(np.float32)
            self.weights[way + ".h"] = draw.normal(0, 0.2, (UNITS, 4 * UNITS)).astype(np.float32)
        self.weights["out"] = draw.normal(0, 0.2, 2 * UNITS + 1).astype(np.float32)

    def _read(self, way: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block; padding at the end leaves a state as it is."""
        steps, n = real.shape
        drive = x @ self.weights[way + ".x"]
        h, c = np.zeros((n, UNITS), np.float32), np.zeros((n, UNITS), np.float32)
        states, kept = np.zeros((steps, n, UNITS), np.float32), []
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            z = drive[t] + h @ self.weights[way + ".h"]
            gates, new = _sigmoid(z[:, : 3 * UNITS]), np.tanh(z[:, 3 * UNITS :])
            i, f, o = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
            m = real[t][:, None]
            kept.append((t, h, c, i, f, o, new, m))
            c = np.where(m, f * c + i * new, c)
            h = np.where(m, o * np.tanh(c), h)
            states[t] = h
        return states, kept

    def read(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Probability of belonging to the article, by block and page."""
        both = np.concatenate([self._read("ahead", x, real)[0], self._read("back", x, real)[0]], axis=2)
        return _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])

    def gradient(self, x: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy over all real blocks."""
        read = {way: self._read(way, x, real) for way in ("ahead", "back")}
        both = np.concatenate([read["ahead"][0], read["back"][0]], axis=2)
        error = (_sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1]) - wanted) * real / real.sum()
        out = {"out": np.append(np.einsum("tn,tnu->u", error, both), error.sum()).astype(np.float32)}
        for k, (way, (_, kept)) in enumerate(read.items()):
            by_state = error[:, :, None] * self.weights["out"][k * UNITS : (k + 1) * UNITS]
            by_drive = np.zeros((*real.shape, 4 * UNITS), np.float32)
            by_h = by_c = np.zeros((real.shape[1], UNITS), np.float32)
            recurrent = np.zeros_like(self.weights[way + ".h"])
            for t, h, c, i, f, o, new, m in reversed(kept):
                by_h = by_h + by_state[t]
                squashed = np.tanh(f * c + i * new)
                to_c = by_c + by_h * o * (1 - squashed**2)
                z = np.concatenate([to_c * new * i * (1 - i), to_c * c * f * (1 - f), by_h * squashed * o * (1 - o), to_c * i * (1 - new**2)], axis=1) * m
                by_drive[t] = z
                recurrent += h.T @ z
                by_h, by_c = np.where(m, z @ self.weights[way + ".h"].T, by_h), np.where(m, to_c * f, by_c)
            out[way + ".h"] = recurrent
            out[way + ".x"] = x.reshape(-1, x.shape[2]).T @ by_drive.reshape(-1, 4 * UNITS)
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, blocks downwards, and which places hold a block."""
    steps = max(map(len, pages))
    x, real = np.zeros((steps, len(pages), PATH + WORDS + 4), np.float32), np.zeros((steps, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k], real[: len(page), k] = page, True
    return x, real


@lru_cache(1)
def trained_labeller(pages: int = PAGES, passes: int = PASSES) -> BlockLabeller:
    """Train on example pages by Adam steps over groups of pages of similar length."""
    examples = [example_page(k) for k in range(pages)]
    examples = sorted(((block_vectors(b), np.array(wanted, np.float32)) for b, wanted in examples if b), key=lambda e: len(e[0]))
    groups = []
    for k in range(0, len(examples), 50):
        x, real = padded([v for v, _ in examples[k : k + 50]])
        wanted = np.zeros(real.shape, np.float32)
        for j, (_, w) in enumerate(examples[k : k + 50]):
            wanted[: len(w), j] = w
        groups.append((x, real, wanted))
    labeller, draw, step = BlockLabeller(), np.random.default_rng(1), 0
    first, second = ({k: np.zeros_like(w) for k, w in labeller.weights.items()} for _ in range(2))
    for turn in range(passes):
        rate = 0.01 * (1 - turn / passes) + 0.0005
        for k in draw.permutation(len(groups)):
            step += 1
            for name, g in labeller.gradient(*groups[k]).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.001 * (g * g - second[name])
                labeller.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return labeller


def main_texts(labeller: BlockLabeller, pages: list[str | None]) -> list[str]:
    """The main text of each page."""
    blocks = [page_blocks(p or "") for p in pages]
    out, group = [""] * len(pages), []
    order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
    for place, k in enumerate(order):
        group.append(k)
        if place + 1 == len(order) or (len(group) + 1) * len(blocks[order[place + 1]]) > STEP_BLOCKS:
            chosen = labeller.read(*padded([block_vectors(blocks[j]) for j in group])) > 0.5
            for column, j in enumerate(group):
                out[j] = " ".join(b.text for b, yes in zip(blocks[j], chosen[:, column]) if yes)
            group = []
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages(page_id, url, html)``."""
    sent = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        found = []
        for k in range(0, len(html), 256):
            found += main_texts(sent.value, html.slice(k, 256).to_pylist())
        return pa.array(found, pa.string())

    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def main_text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    ship_package(spark)
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
