"""Models and reports, each implemented as a DataFrame transformation."""
