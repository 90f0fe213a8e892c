"""A class-weighted random forest that uses the same training procedure for any input size.

It trains on a stratified sample of at most ``ForestSettings.max_rows`` labelled rows. The bootstrap
samples are shuffled to tasks, each of which grows a subset of the trees in full (``training``). The
result is a table with one row per node. For scoring, it is sent to the executors in blocks of trees,
so the input rows are never shuffled, regardless of their number (``model``).

MLlib's random forest is unsuitable here: it does not expose its bootstrap samples, so it has no
out-of-bag estimate, it cannot score with only its first n trees, and it keeps every node in one process.
"""

from pyspark import cloudpickle

from connsift.operators.forest import codes, growing, walking
from connsift.operators.forest.model import Forest, with_predictions
from connsift.operators.forest.settings import ForestSettings
from connsift.operators.forest.training import TrainingSet, fit_forest

__all__ = ["Forest", "ForestSettings", "TrainingSet", "fit_forest", "with_predictions"]

# Pickle the executor-side modules by value, so executors do not need this package installed.
for _module in (codes, growing, walking):
    cloudpickle.register_pickle_by_value(_module)
