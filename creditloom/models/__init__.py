"""Model training and inference. Spark partitions the rows and aggregates results; NumPy computes within each task."""

from pyspark import cloudpickle

from creditloom.models import matrices, minibatch

# These modules run inside tasks. Pickle them by value so they do not need to be installed on the executors.
cloudpickle.register_pickle_by_value(matrices)
cloudpickle.register_pickle_by_value(minibatch)
