"""Mixing a corpus to target weights when a document can belong to several domains.

A classifier fitted on labelled documents gives every document a probability for each domain.
A domain's expected tokens are the documents' tokens weighted by these probabilities.  Each
domain gets a nonnegative rate, and a document's rate is the mean of the domains' rates under
its probabilities; projected gradient descent finds the rates whose expected domain totals
come closest to the targets in least squares.  All that the gradient needs from the corpus are
the sums of ``tokens * p_j * p_k``, gathered in one distributed pass over every document.

A rate says how often a document is taken: 0.3 takes three of ten such documents, 2 takes each
twice.  A hash of the id decides, so a second run takes the same documents.
"""

from __future__ import annotations

import itertools
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.labelled import labelled_texts, sample_per_class
from feedmerge.sinks.shipping import ship_packages
from feedmerge.sinks.workspace import ensure_checkpoint_dir

log = logging.getLogger(__name__)

TOKEN = re.compile(r"\w+|[^\w\s]+")


def tokens_of(text: str | None) -> set[str]:
    """The distinct words, and runs of other signs, of a text."""
    return set(TOKEN.findall((text or "").lower()))


@dataclass
class DomainModel:
    """Softmax regression over which telling words occur in a text."""

    domains: list[str]
    words: dict[str, np.ndarray]
    offset: np.ndarray  # of a text without any telling word

    @classmethod
    def fit(
        cls, texts: list[str], labels: list[str], domains: list[str], shares: list[float] | None = None, epochs: int = 300, rate: float = 0.3, penalty: float = 1e-5, min_z: float = 5.0,
    ) -> DomainModel:
        """Adaptive full-batch gradient descent.  A domain without examples gets probability 0.

        Only words that some domain uses more or less often than the others, by ``min_z`` standard
        errors, are learned from; the many other words of a long text would drown them.
        ``shares`` are the domains' shares among all documents, if the sample's are others.
        """
        if not texts:
            return cls(domains, {}, np.zeros(len(domains)))
        number: dict[str, int] = {}
        rows = [[number.setdefault(w, len(number)) for w in sorted(tokens_of(t))] for t in texts]
        words, owner = np.fromiter(itertools.chain(*rows), np.int64), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        y = np.array([domains.index(v) for v in labels])
        counts = np.bincount(y, minlength=len(domains)).astype(float)
        sampled = np.log(np.maximum(counts, 1e-300) / counts.sum())
        texts_with = np.stack([np.bincount(words[y[owner] == k], minlength=len(number)) for k in range(len(domains))], axis=1)
        share = texts_with.sum(axis=1, keepdims=True) / len(rows)
        apart = np.abs(texts_with - counts * share) / np.sqrt(np.maximum(1.0, counts * share * (1 - share)))
        telling = np.flatnonzero(apart.max(axis=1, initial=0) >= min_z)
        kept = np.isin(words, telling)
        words, owner = np.searchsorted(telling, words[kept]), owner[kept]
        # The last row is the offset: that a text has no telling word says something, too.
        words, owner = np.append(words, np.full(len(rows), len(telling))), np.append(owner, np.arange(len(rows)))
        w, squares = np.zeros((len(telling) + 1, len(domains))), np.full((len(telling) + 1, len(domains)), 1e-8)
        for _ in range(epochs):
            logits = np.stack([np.bincount(owner, w[words, k], len(rows)) for k in range(len(domains))], axis=1) + sampled
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True) - np.eye(len(domains))[y]
            grad = np.stack([np.bincount(words, error[owner, k], len(w)) for k in range(len(domains))], axis=1) / len(rows) + penalty * w
            squares += grad * grad
            w -= rate * grad / np.sqrt(squares)
        names = list(number)
        true = sampled if shares is None else np.log(np.maximum(shares, 1e-300) / np.sum(shares))
        return cls(domains, {names[i]: w[k] for k, i in enumerate(telling)}, w[-1] + np.where(counts > 0, true, sampled))

    def posterior(self, text: str | None) -> np.ndarray:
        logits = sum((self.words[t] for t in self.words.keys() & tokens_of(text)), self.offset)
        p = np.exp(logits - logits.max())
        return p / p.sum()


def domain_rates(gram: np.ndarray, targets: np.ndarray, steps: int = 5000) -> np.ndarray:
    """Nonnegative rates ``r`` for which ``gram @ r`` comes closest to ``targets``, by projected gradient."""
    scale = max(float(np.linalg.norm(gram, 2)), 1e-300)
    a, b = gram / scale, targets / scale
    rates = last = np.ones(len(b))
    for k in range(1, steps + 1):
        ahead = rates + (k - 1) / (k + 2) * (rates - last)
        last, rates = rates, np.maximum(0.0, ahead - a.T @ (a @ ahead - b))
    return rates


def missed_targets(gram: np.ndarray, rates: np.ndarray, targets: dict[str, float], by: float = 0.01) -> dict[str, float]:
    """Expected token shares of the domains that miss their target share by more than ``by``.

    Uncertain posteriors can make targets unreachable: who may be toxic can't be dropped alone.
    """
    totals, wanted = gram @ rates, np.array(list(targets.values()))
    shares = totals / max(totals.sum(), 1e-300)
    return {d: float(s) for d, s, w in zip(targets, shares, wanted / wanted.sum()) if totals.sum() > 0 and abs(s - w) > by}


def mixing_rates(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], anchor: str, id_col: str = "doc_id", text_col: str = "text",
    domain_col: str = "domain", per_domain: int = 2000, tolerance: float = 0.05,
) -> DataFrame:
    """``(id, tokens, posterior, rate, copies)`` for every row of ``docs``; ``posterior`` follows ``targets``.

    ``targets`` are the domains' shares of the tokens taken.  The total is set so that the
    ``anchor`` domain keeps the tokens it has.  ``labels`` gives ``(id, domain)`` for some
    documents, of which about ``per_domain`` of each domain are learned from; labels outside
    ``targets`` are ignored.  A rate within ``tolerance`` of a whole number counts as that number,
    so documents are not dropped or doubled for small doubts about their domain.  Targets that the
    rates cannot reach are logged with the share to expect.  NULL and empty texts have no tokens and the posterior of a text without telling words.
    Repeated rows get the same rate and copies; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_packages(docs.sparkSession, "feedmerge")
    domains = list(targets)
    known = labels.filter(F.col(domain_col).isin(domains))
    sample = labelled_texts(docs, sample_per_class(known, id_col, domain_col, per_domain), id_col, text_col)
    labelled = {r["domain"]: r["count"] for r in known.groupBy(F.col(domain_col).alias("domain")).count().collect()}
    model = DomainModel.fit([t for t, _ in sample], [d for _, d in sample], domains, [labelled.get(d, 0) for d in domains])

    @F.pandas_udf("tokens bigint, posterior array<double>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame({"tokens": [len((t or "").split()) for t in texts], "posterior": [model.posterior(t) for t in texts]})

    seen = docs.select(F.col(id_col).alias("id"), read(text_col).alias("r")).select("id", "r.*").checkpoint()
    p = [F.get("posterior", F.lit(i)) for i in range(len(domains))]
    gram = np.array([v or 0.0 for v in seen.agg(*[F.sum(F.col("tokens") * a * b) for a in p for b in p]).first()]).reshape(len(p), -1)
    weights, at = np.array(list(targets.values())), domains.index(anchor)
    rates = domain_rates(gram, weights / weights[at] * gram[at].sum())
    for domain, share in missed_targets(gram, rates, targets).items():
        log.warning("domain %s is expected to get %.1f %% of the tokens instead of %.1f %%", domain, 100 * share, 100 * targets[domain] / weights.sum())
    rate = sum((a * float(r) for a, r in zip(p, rates)), F.lit(0.0))
    draw = F.pmod(F.xxhash64("id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    drawn = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")
    copies = F.when(F.abs(F.col("rate") - F.round("rate")) <= tolerance, F.round("rate")).otherwise(drawn).cast("int")
    return seen.withColumn("rate", rate).withColumn("copies", copies).withColumnRenamed("id", id_col)


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], anchor: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as often as their rates say: rows of rate 0 go, rows of rate 2 come twice."""
    rates = mixing_rates(docs, labels, targets, anchor, id_col, text_col)
    others = rates.filter("copies <> 1").groupBy(F.col(id_col).alias("_id")).agg(F.min("copies").alias("_copies"))
    joined = docs.join(others, docs[id_col].eqNullSafe(F.col("_id")), "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    taken = joined.filter("_copies > 0").withColumn("_copy", F.explode_outer(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.select(docs.columns)
