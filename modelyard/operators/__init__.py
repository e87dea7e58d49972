"""DataFrame operators and pipeline stages. Each can be used standalone, and any stage can be referenced in a spec."""
