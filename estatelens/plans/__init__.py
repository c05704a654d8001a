"""End-to-end jobs composed from the operators: cleaning, training, quoting, reports."""
