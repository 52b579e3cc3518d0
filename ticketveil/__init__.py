"""Detect, score and anonymize PII in help-desk tickets with Apache Spark."""

import sys

from pyspark import cloudpickle

from ticketveil.operators.detection import Analyzer
from ticketveil.plans.anonymization import anonymize
from ticketveil.sources.dictionaries import Dictionaries

__all__ = ["Analyzer", "Dictionaries", "anonymize"]

# Serialize executor-side helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
