"""DataFrame -> DataFrame building blocks of the relay and its audits."""
