"""DataFrame -> DataFrame operators: features, verdicts, risk, time, sketches, graph and model."""
