"""Analysis of collector response logs, which show when and why the collected data has gaps."""
