"""Tree ensembles on binned features.

``boosting`` computes every split from aggregated sums. ``forest`` does the same for the top levels
of its trees (``crown``), then trains the remaining ``subtrees`` in batches (``bundles``). Both
phases use the tree-growing rules in ``growth``.
"""
