"""Connected components, in the memory of one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.session import checkpoint_root


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the nodes 0 to n - 1 and the links a[i] - b[i]: the smallest node that each reaches."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_links = label[a] != label[b]
        a, b = a[open_links], b[open_links]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all ends of ``links`` (a, b).

    First each node is merged into the smallest node around it. Of a group with many links
    among its members few are left, and only those go through the rounds of :func:`_smallest_reached`.
    """
    checkpoint_root(links.sparkSession)
    once = _once(links).checkpoint()
    merged = _smallest_around(_both_ways(once)).checkpoint()
    reached = _smallest_reached(links_between(once, merged)).withColumnsRenamed({"component": "low", "node": "component"})
    return merged.join(reached, "component", "left").select("node", F.coalesce("low", "component").alias("component")).checkpoint()


def links_between(links: DataFrame, merged: DataFrame) -> DataFrame:
    """The links (a, b) that are left when every ``node`` is merged into its ``component``."""
    into_a, into_b = (merged.withColumnsRenamed({"node": end, "component": f"into_{end}"}) for end in "ab")
    return _once(links.join(into_a, "a").join(into_b, "b").select(F.col("into_a").alias("a"), F.col("into_b").alias("b")))


def _once(links: DataFrame) -> DataFrame:
    """Each link between two nodes once, the smaller node first."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _smallest_around(both: DataFrame) -> DataFrame:
    return both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))


def _smallest_reached(links: DataFrame) -> DataFrame:
    """Components of links that each come once.

    Every round lets each node take the smallest label around it and then the
    label of its label, so the rounds grow with the logarithm of the longest
    chain. The labels are checkpointed in the shared folder each round, and a
    node's messages are combined before they are shuffled.
    """
    both = _both_ways(links).checkpoint()
    labels = _smallest_around(both).checkpoint()
    while True:
        seen = both.join(labels.withColumnsRenamed({"node": "b"}), "b").groupBy(F.col("a").alias("node"))
        near = labels.join(seen.agg(F.min("component").alias("near")), "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("low")
        )
        of = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = near.join(of, "low").select("node", "was", F.least("low", "next").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("was != component").isEmpty():
            return labels
