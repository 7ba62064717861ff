"""The jobs: staging, warehouse loads, serving tables and reports."""
