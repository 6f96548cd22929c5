"""DataFrame-to-DataFrame operators. None of them collects input rows."""
