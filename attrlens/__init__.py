"""attrlens: Spark jobs for labelled face-image collections.

The package turns per-image annotation files into label tables, decodes,
crops and resizes images, draws reproducible samples and folds, and reports
class distributions, accuracy, F1 and experiment results.  Every operator is a
``DataFrame -> DataFrame`` function; the ``plans`` modules bind them to the
stored tables of an image root.
"""

__all__ = ["spec"]
