"""The main text of web pages, by gradient-boosted trees over their blocks.

A classifier tells for each block of a page, large or small, whether it holds
main text.  Its answers are then read from the page down to the smallest
blocks: a block stays only if all blocks around it do, so a menu inside an
article goes, and nothing inside a dropped block comes back.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.page_tree import ROLES, Tree, page_tree

# Begins each text of the training pages that is not main text.
ASIDE = "\ue000"
TRAINING_PAGES = 800


class Trees(NamedTuple):
    """Nodes of all trees: the tested feature (-1 in leaves), its limit, the nodes to go to, and leaf values."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int


class PageWriter:
    """Writes made-up pages of many layouts, in which main text is known."""

    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        count = self.pick.randint(low, high)
        words = ["".join(self.pick.choices("aeinorstl", k=self.pick.randint(2, 9))) for _ in range(count)]
        for k in range(self.pick.randint(5, 15), count, self.pick.randint(6, 18)):
            words[k] += self.pick.choice(".,")
        return html.escape(" ".join(words).capitalize()) + self.pick.choice([".", ".", ""])

    def block(self, role: str, tag: str, inside: str) -> str:
        """An element for a purpose, told by its name, its class or id, or not at all."""
        chance = self.pick.random()
        if chance < 0.2 and role in ("article", "menu"):
            return f"<div>{inside}</div>"
        if chance < 0.4:
            return f"<{tag}>{inside}</{tag}>"
        tag = tag if chance < 0.6 else self.pick.choice(["div", "div", "section"])
        name = self.pick.choice(ROLES[role])
        name = self.pick.choice([name, f"{name}-{self.pick.choice(['wrap', 'box', 'inner', 'list', 'area'])}", f"js-{name}"])
        if role == "article" and chance > 0.8:
            name += f" {self.pick.choice(['no', 'with', 'has'])}-{self.pick.choice(ROLES[self.pick.choice([*ROLES])])}"
        return f'<{tag} {self.pick.choice(["class", "class", "id"])}="{name}">{inside}</{tag}>'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/">{ASIDE}{self.words(1, 4)}</a>' for _ in range(self.pick.randint(low, high))]
        if self.pick.random() < 0.7:
            return f"<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul>"
        return " | ".join(items)

    def aside_text(self, low: int, high: int) -> str:
        text = ASIDE + self.words(low, high)
        return self.pick.choice([text, f"<p>{text}</p>", f"<div>{text}</div>"])

    def extra(self, role: str) -> str:
        """A block that is no main text."""
        write = {
            "menu": lambda: self.block(role, "nav", self.links(3, 12)),
            "advert": lambda: f'<div class="{self.pick.choice(ROLES[role])}">{self.aside_text(2, 60)}</div>',
            "comment": lambda: self.comments(),
            "aside": lambda: self.block(role, "aside", f"<h3>{ASIDE}{self.words(1, 4)}</h3>" + self.pick.choice([self.links(2, 9), self.aside_text(5, 70)])),
            "notice": lambda: f'<div class="{self.pick.choice(ROLES[role])}">{self.aside_text(5, 60)}<button>{ASIDE}ok</button></div>',
            "header": lambda: f"<header>{self.aside_text(1, 12)}{self.links(0, 6)}</header>",
            "footer": lambda: self.block(role, "footer", self.aside_text(3, 60) + self.links(0, 8)),
            "form": lambda: f"<form><label>{ASIDE}{self.words(1, 9)}</label><input><p>{ASIDE}{self.words(1, 30)}</p><button>{ASIDE}go</button></form>",
        }
        return write[role]()

    def comments(self) -> str:
        one = lambda: self.block("comment", "article", f"<p>{ASIDE}{self.words(3, 90)}</p>")
        each = "".join(one() for _ in range(self.pick.randint(1, 8)))
        return f'<{(tag := self.pick.choice(["div", "section", "ol"]))} class="{self.pick.choice(ROLES["comment"])}">{each}</{tag}>'

    def passage(self) -> str:
        """Part of the main text."""
        text = self.words(1, self.pick.choice([8, 40, 150]))
        end = self.pick.choice(["</p>", "</p>", "</p>", ""])
        kinds = [f"<p>{text}{end}"] * 12 + [f"<h2>{self.words(1, 8)}</h2>", f"<blockquote><p>{text}</p></blockquote>", f"<pre>{text}</pre>"]
        kinds += [f"<p>{self.words(1, 20)} <a href='/'>{self.words(1, 4)}</a> {text}{end}", f"<p><b>{text}<br>", f"<div>{text}</div>"]
        kinds += [f"<ul>{''.join(f'<li>{self.words(2, 25)}</li>' for _ in range(self.pick.randint(2, 6)))}</ul>"]
        kinds += [f"<table><tr><th>{self.words(1, 3)}<th>{self.words(1, 3)}<tr><td>{self.words(1, 5)}<td>{self.words(1, 5)}</table>"]
        return self.pick.choice(kinds)

    def page(self) -> str:
        some = lambda roles, most: [self.extra(self.pick.choice(roles)) for _ in range(self.pick.randint(0, most))]
        body = [self.passage() for _ in range(self.pick.choice([1, 2, 4, 8, 20]))]
        for extra in some(["advert", "aside", "form", "notice"], 2):
            body.insert(self.pick.randint(0, len(body)), extra)
        title = f"<h1>{self.words(1, 12)}</h1>"
        body = [self.pick.choice([title, title, f"<header>{title}</header>", ""]), *body, *some(["comment", "aside", "menu", "form"], 2)]
        if self.pick.random() < 0.1:
            return self.pick.choice([self.words(1, 80), "".join(body)])
        article = self.block("article", self.pick.choice(["article", "main", "article"]), "".join(body))
        around = some(["aside", "advert", "menu"], 2), some(["aside", "comment", "advert", "form"], 3)
        middle = "".join([*around[0], article, *around[1]])
        for _ in range(self.pick.randint(0, 2)):
            middle = f'<div class="{self.pick.choice(["wrapper", "container", "page", "row", "site", "layout", "content"])}">{middle}</div>'
        top = [*some(["notice", "advert"], 1), *some(["header", "menu", "form"], 3), *some(["advert"], 1)]
        bottom = some(["footer", "footer", "notice", "menu"], 2)
        return f"<html><head><title>x</title></head><body>{''.join(top)}{middle}{''.join(bottom)}</body></html>"


def labelled_blocks(spark: SparkSession, pages: int = TRAINING_PAGES) -> DataFrame:
    """``features`` and ``label`` of the blocks of made-up pages; 1 if main text is inside."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column("id").to_pylist():
                tree = page_tree(PageWriter(seed).page())
                main = np.array([t is not None and ASIDE not in t for t in tree.texts])
                for k in range(len(main) - 1, 0, -1):
                    main[tree.parent[k]] |= main[k]
                used = np.flatnonzero(tree.characters > 0)
                yield pa.record_batch(
                    {"features": pa.array(list(tree.features[used])), "label": main[used].astype(float)}
                )

    return spark.range(0, pages, numPartitions=4).mapInArrow(write, "features array<double>, label double")


def learn_blocks(spark: SparkSession, rounds: int = 12, depth: int = 5) -> Trees:
    """Fit the classifier on the blocks of ``TRAINING_PAGES`` made-up pages."""
    rows = labelled_blocks(spark).select(array_to_vector("features").alias("features"), "label")
    return as_arrays(GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(rows), depth)


def as_arrays(model: GBTClassificationModel, depth: int) -> Trees:
    nodes: list[tuple[int, float, int, int, float]] = []

    def add(node, weight: float) -> int:
        here = len(nodes)
        nodes.append((-1, 0.0, here, here, weight * node.prediction()))
        if node.subtreeDepth():
            test = node.split()
            nodes[here] = (test.featureIndex(), test.threshold(), add(node.leftChild(), weight), add(node.rightChild(), weight), 0.0)
        return here

    roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
    return Trees(*map(np.array, zip(*nodes, strict=True)), np.array(roots), depth)


def scores(trees: Trees, features: np.ndarray) -> np.ndarray:
    """Sum of the trees' values for each row; above zero for main text."""
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for root in trees.roots:
        at = np.full(len(features), root)
        for _ in range(trees.depth):
            lower = features[rows, trees.feature[at]] <= trees.limit[at]
            at = np.where(lower, trees.left[at], trees.right[at])
        total += trees.value[at]
    return total


def kept_texts(tree: Tree, score: np.ndarray) -> list[str]:
    """Texts of the blocks that stay.

    A block's worth is its own score plus that of the blocks inside it that
    would stay, weighted by their share of its text.  It stays if its worth is
    above zero and the block around it stays.
    """
    inside = np.zeros(len(score))
    for k in range(len(score) - 1, 0, -1):
        worth = score[k] + inside[k]
        if worth > 0:
            inside[tree.parent[k]] += worth * tree.characters[k] / max(tree.characters[tree.parent[k]], 1)
    stays = score + inside > 0
    stays[0] = True
    for k in range(1, len(score)):
        stays[k] &= stays[tree.parent[k]]
    return [text for text, stay in zip(tree.texts, stays, strict=True) if stay and text]


def with_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_column`` in ``text_column``.

    Character references are decoded, white space within a block becomes one
    blank, and blocks are joined by line breaks in page order.  The text is
    empty if the html is null, empty or has no main text.  Rows and other
    columns pass unchanged, but for one that has the new column's name.
    """
    spark = pages.sparkSession
    model = spark.sparkContext.broadcast(learn_blocks(spark))

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        found: list[str] = []
        for start in range(0, len(column), 200):
            trees = [page_tree(page.as_py() or "") for page in column[start : start + 200]]
            score = scores(model.value, np.concatenate([t.features for t in trees]))
            ends = np.cumsum([len(t.parent) for t in trees])
            found += ["\n".join(kept_texts(t, s)) for t, s in zip(trees, np.split(score, ends[:-1]), strict=True)]
        return pa.array(found, pa.string())

    return pages.withColumn(text_column, extract(html_column))
