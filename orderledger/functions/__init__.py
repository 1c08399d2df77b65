"""Native Column expressions shared by the operators: feed times, money, labels."""
