"""Validation against historical data: select clean stored receipts to replay and backtest the planning rules."""
