"""Jobs: the employee job, its run settings, and ready-made jobs over a table folder."""
