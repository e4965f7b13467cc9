"""Plain-Python, one-request-at-a-time models of the change jobs, used as brute-force references."""

from __future__ import annotations

import base64
import datetime as dt


def replay_edges(stored: dict, events: list) -> dict:
    """stored: {key: time}; events: [(order, kind 'add'|'remove', key, time)] -> next {key: time}."""
    state = dict(stored)
    for _, kind, key, t in sorted(events, key=lambda e: e[0]):
        if kind == "add":
            state.setdefault(key, t)
        else:
            state.pop(key, None)
    return state


def replay_creators(rows: list[dict], requests: list[dict]) -> tuple[list[dict], list[int]]:
    """rows: creator dicts (id, user_id, handle, wallet, bio, status, created_at);
    requests: dicts (order, request_id, user_id, handle, wallet, bio, new_id, received_at)."""
    state = [dict(r) for r in rows]
    rejected = []
    for q in sorted(requests, key=lambda r: r["order"]):
        clash = any(r["user_id"] != q["user_id"]
                    and (r["handle"].lower() == q["handle"].lower() or r["wallet"] == q["wallet"]) for r in state)
        if clash:
            rejected.append(q["request_id"])
            continue
        mine = [r for r in state if r["user_id"] == q["user_id"]]
        for r in mine:
            r.update(handle=q["handle"], wallet=q["wallet"], bio=q["bio"])
        if not mine:
            state.append(dict(id=q["new_id"], user_id=q["user_id"], handle=q["handle"], wallet=q["wallet"],
                              bio=q["bio"], status=0, created_at=q["received_at"]))
    return state, rejected


class Site:
    """The site's tables in memory; ``apply`` runs one request and says whether it was accepted and changed anything."""

    def __init__(self, rows: dict[str, list[dict]]):
        self.users = {r["handle"]: dict(r) for r in rows["users"]}
        self.creators = [dict(r) for r in rows["creators"]]
        self.wallets = {r["owner"]: r["user_id"] for r in rows["wallet_owners"]}
        self.follows = {(r["follower_id"], r["followee_id"]) for r in rows["follows"]}
        self.videos = {r["id"] for r in rows["videos"]}
        self.likes = {(r["object_id"], r["user_id"]) for r in rows["likes"] if r["object_type"] == "video"}
        self.comments = {r["id"]: r["user_id"] for r in rows["comments"] if r["object_type"] == "video"}
        self.tokens = {r["mint"]: r["initial_supply"] for r in rows["tokens"]}
        self.orders = {r["id"].lower(): dict(r) for r in rows["token_orders"]}
        self.buyers: dict[str, str | None] = {}

    def _known(self, *ids) -> bool:
        everybody = {u["id"] for u in self.users.values()}
        return all(i in everybody for i in ids)

    def apply(self, route: str, body: dict, request: int, received_at, capitalised: str) -> tuple[bool, bool]:
        return getattr(self, route)(body, request, received_at, capitalised)

    def _name(self, handle, request, **values):
        user = self.users.get(handle)
        before = dict(user) if user else None
        user = user or {"id": f"new-{request}", "avatar_url": None, "bio": None}
        user.update(values)
        self.users[handle] = user
        return True, user != before

    def upsert_user(self, b, request, *_):
        return self._name(b["handle"], request, display_name=b["displayName"], avatar_url=b.get("avatarUrl"), bio=b.get("bio"))

    def ensure_user(self, b, request, _, capitalised):
        return self._name(b["handle"], request, display_name=capitalised)

    def post(self, b, *_):
        ok = self._known(b["userId"]) if "userId" in b else b.get("handle") in self.users
        return ok, ok

    def video(self, b, *_):
        return (self._known(b["userId"]),) * 2

    def _edge(self, edges, edge, add):
        before = edge in edges
        (edges.add if add else edges.discard)(edge)
        return True, before != add

    def follow(self, b, *_):
        edge = b["follower"], b["followee"]
        return self._edge(self.follows, edge, True) if edge[0] != edge[1] and self._known(*edge) else (False, False)

    def unfollow(self, b, *_):
        return self._edge(self.follows, (b["follower"], b["followee"]), False)

    def like(self, b, *_):
        ok = b["videoId"] in self.videos and self._known(b["userId"])
        return self._edge(self.likes, (b["videoId"], b["userId"]), True) if ok else (False, False)

    def unlike(self, b, *_):
        return self._edge(self.likes, (b["videoId"], b["userId"]), False)

    def comment(self, b, *_):
        return (b["videoId"] in self.videos and self._known(b["userId"]),) * 2

    def uncomment(self, b, *_):
        own = self.comments.get(b["commentId"]) == b["userId"]
        if own:
            del self.comments[b["commentId"]]
        return True, own

    def bind_wallet(self, b, *_):
        if not self._known(b["userId"]):
            return False, False
        before = self.wallets.get(b["owner"])
        self.wallets[b["owner"]] = b["userId"]
        return True, before != b["userId"]

    def upsert_creator(self, b, request, received_at, _):
        handle, wallet, user = b["handle"], b["wallet"], b["userId"]
        if not self._known(user) or any(c["user_id"] != user and (c["handle"].lower() == handle.lower() or c["wallet"] == wallet)
                                        for c in self.creators):
            return False, False
        mine = [c for c in self.creators if c["user_id"] == user]
        before = [dict(c) for c in mine]
        for c in mine:
            c.update(handle=handle, wallet=wallet, bio=b.get("bio"))
        if not mine:
            self.creators.append(dict(id=f"new-{request}", user_id=user, handle=handle, wallet=wallet, bio=b.get("bio"),
                                      created_at=received_at))
        return True, not mine or mine != before

    def launch(self, b, _, received_at, __):
        text = f"{b['handle']}:{int(received_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}"
        mint = "M" + base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")[:31]
        ok = mint not in self.tokens and any(c["handle"].lower() == b["handle"].lower() for c in self.creators)
        if ok:
            self.tokens[mint] = int(b["initialSupply"])
        return ok, ok

    def _price(self, mint, side, amount):
        if mint not in self.tokens:
            return False
        price = 0.5 + 0.0000001 * float(self.tokens[mint] or 0)
        return (amount / price if side == "buy" else amount * price) < 2.0 ** 63 and price < 1e14

    def quote(self, b, *_):
        return self._price(b.get("mint"), b["side"], float(b["amount"])), False

    def order(self, b, *_):
        return (int(b["amountIn"]) > 0 and self._price(b["mint"], b["side"], float(b["amountIn"])),) * 2

    def credit(self, b, *_):
        return (b["mint"] in self.tokens,) * 2

    def execute(self, b, *_):
        order = self.orders.get(b["orderId"].lower())
        if order is None or order["mint"] not in self.tokens:
            return False, False
        moves = order["status"] == "preview" and order["payer"] is not None
        if moves:
            order["status"] = "executed"
            self.buyers[order["id"]] = self.wallets.get(order["payer"])
        return True, moves
