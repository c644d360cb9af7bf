"""Pipeline jobs that move notices through the Bronze, Silver and Gold layers."""
