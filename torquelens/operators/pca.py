"""Principal components from a distributed covariance matrix.

Each task reduces its rows to (count, sum, X^T X) with numpy; Spark adds these
d * d partial sums and only the d * d covariance matrix reaches the driver,
where it is eigen-decomposed. Scores are a narrow map over the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torquelens.session import ship_package


def covariance(df: DataFrame, features: str = "features") -> tuple[np.ndarray, np.ndarray, int]:
    """(mean vector, sample covariance matrix with divisor n - 1, n) of an array column."""
    d = len(df.select(features).first()[0])
    schema = T.StructType([T.StructField("n", T.LongType()),
                           T.StructField("s", T.ArrayType(T.DoubleType())),
                           T.StructField("g", T.ArrayType(T.DoubleType()))])

    def run(batches):
        import pandas as pd
        n, s, g = 0, np.zeros(d), np.zeros((d, d))
        for pdf in batches:
            x = np.array(pdf[features].tolist(), dtype="float64").reshape(-1, d)
            n += len(x)
            s += x.sum(axis=0)
            g += x.T @ x
        yield pd.DataFrame({"n": [n], "s": [s.tolist()], "g": [g.ravel().tolist()]})

    ship_package(df.sparkSession)
    parts = df.select(features).mapInPandas(run, schema).collect()
    n = sum(p["n"] for p in parts)
    s = np.sum([np.array(p["s"]) for p in parts], axis=0)
    g = np.sum([np.array(p["g"]).reshape(d, d) for p in parts], axis=0)
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / (n - 1)
    return mean, cov, n


def spectrum(df: DataFrame, features: str = "features") -> tuple[DataFrame, np.ndarray]:
    """Eigenvalues (descending), variance ratios, running totals and unit loadings.

    Each loading's largest-magnitude entry is made positive. Returns the
    spectrum table and the mean vector used for centring.
    """
    mean, cov, _ = covariance(df, features)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    rows = []
    total = vals.sum()
    cum = 0.0
    for j in range(len(vals)):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        cum += vals[j] / total
        rows.append((j + 1, float(vals[j]), float(vals[j] / total), float(cum),
                     [float(x) for x in v]))
    schema = ("component int, eigenvalue double, variance_ratio double, cumulative_ratio double, "
              "loadings array<double>")
    return df.sparkSession.createDataFrame(rows, schema), mean


def select_components(spec: DataFrame, first: int = 10, share: float = 0.9) -> DataFrame:
    """Fewest components reaching the cumulative-variance threshold, in two modes.

    'range': threshold c1 + share * (c_first - c1) over the first ``first``
    cumulative ratios; 'absolute': threshold ``share`` over all components.
    """
    c = [r["cumulative_ratio"] for r in spec.orderBy("component").collect()]
    head = c[:first]
    rng = head[0] + share * (head[-1] - head[0])

    def pick(values, t):
        return next((i + 1 for i, v in enumerate(values) if v >= t), None)

    rows = [("range", float(rng), pick(head, rng)), ("absolute", float(share), pick(c, share))]
    return spec.sparkSession.createDataFrame(rows, "mode string, threshold double, components int")


def project(df: DataFrame, loadings: list[list[float]], mean, features: str = "features",
            out: str = "scores") -> DataFrame:
    """Scores: the centred feature vector dotted with each loading, in order."""
    m = [float(v) for v in mean]
    centred = [F.col(features)[i] - F.lit(m[i]) for i in range(len(m))]
    scores = []
    for load in loadings:
        expr = None
        for i, w in enumerate(load):
            term = centred[i] * F.lit(float(w))
            expr = term if expr is None else expr + term
        scores.append(expr)
    return df.withColumn(out, F.array(*scores))
