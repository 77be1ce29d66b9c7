"""Tree ensembles trained level by level on Spark, with many fits batched into one job.

While nodes are large, rows are not shuffled. At each level, tasks route their rows through the existing
splits and shuffle partial histograms, from which downstream tasks choose the next splits. Once a node of a deep
tree is small enough, its binned rows are shuffled to one task that builds the subtree (PLANET: Panda, Herbach,
Basu and Bayardo 2009). All sums are integers and all sampling is hash-based, so a forest does not depend on
how the data is partitioned or the work is distributed.

MLlib trains forests the same way, but one fit at a time, without random thresholds, and with dense
histograms that are very slow for deep trees with many classes. Boosting is delegated to MLlib.
"""

from gazeloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
