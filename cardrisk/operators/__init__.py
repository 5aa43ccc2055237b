"""DataFrame -> DataFrame operators: staging, marts, reports and checks."""
