"""Query plans of the warehouse: cleaning, placement, dimensions, facts and reports."""
