"""Stadium event operations: a dimensional data mart and reports for gates, staff, sales and incidents."""
