"""Panel regressions and predictive models."""
