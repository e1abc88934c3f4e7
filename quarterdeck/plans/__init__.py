"""Query plans: reports, loads and analyses composed from the operators."""
