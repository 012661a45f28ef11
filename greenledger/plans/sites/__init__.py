"""Protected sites and their coverage by country."""
