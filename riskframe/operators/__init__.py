"""DataFrame operators and fitted models for survival analysis and credit scoring."""
