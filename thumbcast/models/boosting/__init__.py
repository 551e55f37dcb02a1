"""Histogram-based gradient-boosted trees, with histograms aggregated over all rows in Spark (Chen and Guestrin, 2016).

``rows`` keeps the binned rows on the executors. In each pass of ``training``, every partition sums the gradients per
node and bin (``histograms``) for all fits at once, and ``growth`` adds the best splits to their trees.
"""

from thumbcast.models.boosting.model import BoostedModel
from thumbcast.models.boosting.rows import BinnedRows
from thumbcast.models.boosting.settings import EARLY_STOPPING, PATIENCE, Boosting, Fit
from thumbcast.models.boosting.training import Fitted, boost, fit_boosted

__all__ = [
    "EARLY_STOPPING",
    "PATIENCE",
    "BinnedRows",
    "BoostedModel",
    "Boosting",
    "Fit",
    "Fitted",
    "boost",
    "fit_boosted",
]
