"""Column-expression helpers; all of them compile to JVM expressions."""

from riskframe.functions.names import legal_names
from riskframe.functions.normal import normal_cdf, normal_upper_tail
from riskframe.functions.random import seeded_uniform

__all__ = ["legal_names", "normal_cdf", "normal_upper_tail", "seeded_uniform"]
