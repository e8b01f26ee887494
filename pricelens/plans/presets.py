"""The price-model presets: which feature blocks, vector sizes, folds, members and blends each uses.

Booster parameters are stated per member, in the order leaf-wise, level-wise, symmetric: rounds, learning rate, depth,
minimum rows per leaf, row sampling and column sampling, and for all members their leaves and patience.  MLlib has one
boosted-tree learner, for which each round is several jobs, and it grows whole levels.  So the learning rate becomes ``STEP``
and rounds and patience shrink in proportion, and depth is limited to that of a full tree with the stated leaves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pricelens.operators.models import Profile


@dataclass(frozen=True)
class Preset:
    name: str
    text: str | None
    vocab: dict
    ngram: tuple[int, int]
    rank: int
    image: str | None
    scaler: str | None
    folds: int | None
    profiles: list[Profile] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    floor: float = 0.01
    strip_accents: bool = False
    clip_target_iqr: bool = False
    clip_pred_quantiles: bool = False


STEP = 0.2
LEAST_LEAF = 20  # rows per leaf where a member states none


def fitted_profile(name, rounds, rate, depth, leaves, patience, min_leaf=None, subsample=None, colsample=None, seed=42) -> Profile:
    """A member's stated parameters in terms of ``STEP`` and full trees."""
    return Profile(
        name=name,
        rounds=round(rounds * rate / STEP),
        step=STEP,
        depth=min(depth, int(math.log2(leaves))),
        min_leaf=min_leaf or LEAST_LEAF,
        subsample=subsample or 1.0,
        feature_subset=str(colsample) if colsample else "all",
        seed=seed,
        patience=round(patience * rate / STEP) if patience else None,
    )


def _members(rounds, rate, depth, leaves, patience, min_leaf, subsample, colsample) -> list[Profile]:
    names = ["leafwise", "levelwise", "symmetric"]
    return [
        fitted_profile(names[i], rounds[i], rate, depth[i], leaves, patience, min_leaf[i], subsample[i], colsample[i], 42 + i)
        for i in range(len(rounds))
    ]


# Presets, with the settings of each (rounds, rate, depth, leaves, patience, min leaf, row sample, column sample).
PRESETS = {
    "grocery": Preset(
        "grocery", "grocery", {"min_df": 3, "max_df": 0.9, "k": 300}, (1, 2), 100, None, "standard", 5,
        _members([2000, 2000, 1500], 0.02, [12, 12, 10], 50, 150, [30, 5, None], [None, 0.8, None], [0.8, 0.8, None]),
        [0.45, 0.35, 0.20],
    ),
    "deep_image": Preset(
        "deep_image", "deep_image", {"min_df": 3, "max_df": 0.9, "k": 200}, (1, 2), 80, "embedding", "standard", 7,
        _members([2500, 2500, 2000], 0.015, [14, 14, 12], 60, 200, [30, 5, None], [None, 0.8, None], [0.8, 0.8, None]),
        [0.40, 0.35, 0.25],
    ),
    "simple_image": Preset(
        "simple_image", "simple_image", {"min_df": 3, "max_df": 0.9, "k": 200}, (1, 2), 80, "simple", "standard", 5,
        _members([2000, 2000, 1500], 0.02, [12, 12, 10], 50, 150, [None, None, None], [None, 0.8, None], [0.8, 0.8, None]),
        [0.40, 0.35, 0.25],
    ),
    "robust": Preset(
        "robust", "robust", {"min_df": 5, "max_df": 0.9, "k": 100}, (1, 2), 60, "robust", "robust", 5,
        _members([4000, 4000, 3000], 0.005, [12, 12, 10], 80, 400, [50, 10, None], [None, 0.75, None], [0.75, 0.75, None]),
        [0.50, 0.30, 0.20],
        clip_target_iqr=True,
    ),
    "text_wide": Preset(
        "text_wide", "text_wide", {"k": 5000}, (1, 3), 200, None, "standard", 5,
        _members([1500, 1500, 1500], 0.03, [12, 10, 10], 64, 100, [None, None, None], [None, 0.85, None], [0.85, 0.85, None]),
        [1 / 3, 1 / 3, 1 / 3],
        floor=0.0,
    ),
    "lsa_only": Preset(
        "lsa_only", None, {"k": 6000}, (1, 2), 300, None, "standard", None,
        _members([300, 300, 300], 0.05, [8, 8, 8], 256, None, [None, None, None], [None, 0.8, None], [None, None, None]),
        [0.40, 0.30, 0.30],
        floor=0.0,
    ),
    "general_duo": Preset(
        "general_duo", "general", {"min_df": 2, "max_df": 0.95, "k": 400}, (1, 3), 120, None, "standard", 7,
        _members([1500, 1500], 0.025, [12, 12], 45, 100, [25, 5], [None, 0.8], [0.8, 0.8]),
        [0.55, 0.45],
        clip_pred_quantiles=True,
    ),
    "general_trio": Preset(
        "general_trio", "general", {"min_df": 2, "max_df": 0.95, "k": 500}, (1, 3), 150, None, "standard", 7,
        _members([2000, 2000, 2000], 0.02, [12, 12, 10], 50, 100, [25, 5, None], [None, 0.8, None], [0.8, 0.8, None]),
        [0.40, 0.35, 0.25],
        strip_accents=True,
    ),
}

# The tabular preset's single booster (rows .962, columns .892, 127 leaves, min leaf 23).
TABULAR_PROFILE = replace(fitted_profile("tabular", 1000, 0.0438, 14, 127, 50, 23, 0.962, 0.892), least_depth=2)
