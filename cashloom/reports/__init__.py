"""Accounts receivable reports: outstanding balances, cash received and related documents."""
