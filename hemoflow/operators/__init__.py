"""DataFrame operators: matching, reports, validation, state changes and logs."""
