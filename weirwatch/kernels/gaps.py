"""Partial two-sample statistics for one range partition of a feature's values.

Each range is a table of sorted runs flagged with ``is_baseline``, along with each sample's count
of values below and above the range.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from weirwatch.kernels.runs import flatten_runs, merge

SampleCounts = tuple[np.ndarray, np.ndarray, float]
# Target number of current-sample entries per slice; groups are never split across slices.
# Comparing an entry takes twenty times its size in memory.
_SLICE_ENTRIES = 2**16


def chi_square_term(baseline, current, n_baseline, n_current):
    """Return one value's contribution to Pearson's chi-square, for arrays or Spark columns."""
    denominator = n_baseline * n_current * (baseline + current)
    return (current * n_baseline - baseline * n_current) ** 2 / denominator


def compare_range(runs: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Apply `compare_groups` to a range containing both baseline and current runs."""
    current = runs.filter(pc.invert(runs["is_baseline"]))
    return compare_groups(_get_sample_counts(runs, "baseline"), current, keys)


def compare_groups(
    baseline: SampleCounts, current: pa.Table, keys: Sequence[str]
) -> pa.Table:
    """Compute the KS distance and chi-square terms against the baseline for each current group.

    Both need the baseline's ranks only at the group's own values, so small groups are cheap
    regardless of the baseline size.
    """
    run_group_ids = (
        current.select(keys).to_pandas().groupby(list(keys)).ngroup().to_numpy()
    )
    lengths = pc.list_value_length(current["values"]).to_numpy()
    if lengths.sum() <= _SLICE_ENTRIES:
        return _compare_slice(baseline, current, run_group_ids, keys)
    _, group_idx = np.unique(run_group_ids, return_inverse=True)
    run_slice_ids = (np.bincount(group_idx, lengths).cumsum() // _SLICE_ENTRIES)[
        group_idx
    ]
    results = []
    for slice_id in np.unique(run_slice_ids):
        (run_idx,) = (run_slice_ids == slice_id).nonzero()
        local_group_ids = run_group_ids[run_idx] - group_idx[run_idx].min()
        results.append(
            _compare_slice(baseline, current.take(run_idx), local_group_ids, keys)
        )
    return pa.concat_tables(results)


def _compare_slice(
    baseline: SampleCounts,
    current: pa.Table,
    run_group_ids: np.ndarray,
    keys: Sequence[str],
) -> pa.Table:
    distinct, ranks, n_baseline = baseline
    groups = current.drop_columns(["values", "counts"]).take(
        np.unique(run_group_ids, return_index=True)[1]
    )

    run_idx, values, counts = flatten_runs(current)
    value_counts = pd.Series(counts).groupby([run_group_ids[run_idx], values]).sum()
    group, value = (value_counts.index.get_level_values(level) for level in (0, 1))
    n_below, n_above = (
        groups[f"current_{end}"].to_numpy()[group] for end in ("below", "above")
    )
    n_current = n_below + value_counts.groupby(level=0).transform("sum") + n_above
    current_rank = n_below + value_counts.groupby(level=0).cumsum()
    rank_lt, rank_le = (
        ranks[np.searchsorted(distinct, value, end)] for end in ("left", "right")
    )

    cdf_diff_at = abs(rank_le / n_baseline - current_rank / n_current)
    cdf_diff_below = abs(
        rank_lt / n_baseline - (current_rank - value_counts) / n_current
    )
    terms = pd.DataFrame(
        {
            "n_current": value_counts,
            "n_matched": rank_le - rank_lt,
            "n_unseen": (rank_le == rank_lt).astype(np.int64),
            "chi_square": chi_square_term(
                rank_le - rank_lt, value_counts, n_baseline, n_current * 1.0
            ),
        }
    )
    stats = terms.groupby(level=0).sum()
    stats["ks_d"] = np.maximum(cdf_diff_at, cdf_diff_below).groupby(level=0).max()
    return pa.table({name: groups[name] for name in keys} | dict(stats.items()))


def measure_distances(runs: pa.Table) -> pa.Table:
    """Compute a range's distinct count, JS divergence, area between CDFs and baseline moments.

    The area between this range's last value and the next range's first is split into one term per
    endpoint, so each range can be processed independently.
    """
    samples = [_get_sample_counts(runs, name) for name in ("baseline", "current")]
    values = np.union1d(samples[0][0], samples[1][0])
    baseline_cdf, current_cdf = (
        np.append(ranks[0], ranks[np.searchsorted(distinct, values, "right")]) / total
        for distinct, ranks, total in samples
    )
    cdf_diff = np.abs(baseline_cdf - current_cdf)
    p, q = np.diff(baseline_cdf), np.diff(current_cdf)
    mean = np.average(values, weights=p) if p.any() else 0.0
    stats = {
        "n_distinct": len(values),
        "divergence": sum(
            s[s > 0] @ np.log((2 * s / (p + q))[s > 0]) / 2 for s in (p, q)
        ),
        "area": cdf_diff[1:-1] @ np.diff(values)
        + values[0] * cdf_diff[0]
        - values[-1] * cdf_diff[-1],
        "baseline_share": p.sum(),
        "current_share": q.sum(),
        "mean": mean,
        "scatter": p @ (values - mean) ** 2,
    }
    return pa.table(
        {"feature_idx": runs["feature_idx"][:1]} | {k: [v] for k, v in stats.items()}
    )


def side(sample_runs: pa.Table, offsets: pa.Table, name: str) -> SampleCounts:
    """Return the `merge` of one sample's runs and its size across all ranges (1 if empty)."""
    distinct, ranks = merge(sample_runs, offsets[f"{name}_below"][0].as_py())
    return (
        distinct,
        ranks,
        float(max(ranks[-1] + offsets[f"{name}_above"][0].as_py(), 1)),
    )


def _get_sample_counts(runs: pa.Table, name: str) -> SampleCounts:
    return side(
        runs.filter(pc.equal(runs["is_baseline"], name == "baseline")), runs, name
    )
