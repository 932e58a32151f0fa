"""Column expressions shared by the operators: blood-group rules, eligibility,
call-body field parsing, JSON row images and notification texts."""
