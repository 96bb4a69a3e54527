"""DataFrame-to-DataFrame operators. Keys, time and order columns, durations and
predicates are parameters, so the operators compose with ``DataFrame.transform``."""
