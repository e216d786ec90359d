"""riskframe: time-to-event analysis and credit risk scoring on Spark DataFrames.

The package is organised by role:

* ``sources``   typed readers and writers for the raw tables and text exports,
* ``functions`` Column-expression helpers (seeded uniforms, normal tails, names),
* ``operators`` DataFrame-to-DataFrame operators and fitted models,
* ``plans``     whole jobs that chain operators over the input tables,
* ``llm``       preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; nothing subject-sized passes
through the driver.  Fitted models hold only model-sized state
(coefficients, levels, bin edges, curve tables).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
