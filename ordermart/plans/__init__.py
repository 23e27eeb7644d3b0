"""The data model as lazy plans: staging, dimensions, facts, reports and order documents."""
